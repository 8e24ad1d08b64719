"""The audit trail. Entries are committed together with the change they describe."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martwright.session import literal_frame
from martwright.sources.store import Publication

AUDIT_TRAIL = "audit_trail"
SUCCESS, FAILED = "SUCCESS", "FAILED"

_LAST_ENTRY_KEY = "last_audit_entry"
_ENTRY_SCHEMA = (
    "position bigint, logged_at timestamp_ntz, action string, entity string, record_id string, "
    "old_value string, new_value string"
)


def append_entries(
    publication: Publication, entries: DataFrame, status: str = SUCCESS
) -> None:
    """Append entries, numbered after the existing ones by ``position``, which must be positive."""
    last_entry_no = publication.state.get(_LAST_ENTRY_KEY, 0)
    audit_df = entries.withColumnRenamed("position", "entry_no").withColumns(
        {
            "entry_no": col("entry_no") + last_entry_no,
            "run_id": lit(publication.run_id),
            "status": lit(status),
        }
    )
    metrics = publication.append(AUDIT_TRAIL, audit_df, last=F.max("entry_no"))
    publication.state[_LAST_ENTRY_KEY] = metrics["last"] or last_entry_no


def record_action(
    publication: Publication, action: str, status: str = SUCCESS, **details
) -> None:
    """Append a single run-level audit entry for the publication's run."""
    run_fields = ("Run", publication.run_id, None, json.dumps(details))
    entry = (1, publication.started_at, action, *run_fields)
    append_entries(
        publication, literal_frame(publication.spark, [entry], _ENTRY_SCHEMA), status
    )
