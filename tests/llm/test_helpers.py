import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from martwright.llm import arrays
from martwright.llm.groups import find_link_components
from martwright.session import literal_frame

NUMBERS = st.integers(0, 2**63 - 1) | st.integers(0, 300)


@given(st.lists(st.lists(NUMBERS)))
def test_pack_round_trips(rows):
    values = np.array(sum(rows, []), np.int64)
    lengths = [len(row) for row in rows]
    unpacked = arrays.unpack(arrays.pack(values, lengths))
    assert [part.tolist() for part in unpacked] == [values.tolist(), lengths]


@given(st.lists(st.lists(NUMBERS, min_size=1).map(sorted)))
def test_pack_sorted_round_trips(rows):
    values = np.array(sum(rows, []), np.int64)
    lengths = [len(row) for row in rows]
    unpacked = arrays.unpack_sorted(arrays.pack_sorted(values, lengths))
    assert [part.tolist() for part in unpacked] == [values.tolist(), lengths]


def test_shuffled_chain_forms_one_connected_component(spark, configure, rng):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = rng.sample(range(40), 40)
    edges_df = literal_frame(
        spark, [*zip(chain, chain[1:]), (51, 50)], "left long, right long"
    )
    assert dict(find_link_components(edges_df).collect()) == dict.fromkeys(
        range(1, 40), 0
    ) | {51: 50}
