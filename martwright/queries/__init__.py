"""Built-in reports and jobs over a folder of input tables.

Every public function here takes ``(spark, folder)`` and returns a DataFrame. Additional parameters
have defaults and become options of ``python -m martwright run <name>``. Jobs that publish tables
take a ``target`` folder; if it is omitted, they write to scratch space as a dry run.
"""
