import base64
import os
from pathlib import Path

import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, repeat, unhex

from martwright.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, split_at_safe_boundaries
from martwright.llm.queries import RANK_FILE, tokenizer
from tests.llm.corpora import make_documents_df, prose

TEXT_FRAGMENTS = [
    *"aZ9 \t\r\n'.,-é中。😀\xa0\x1c\x85\u0301",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


def rank_file():
    return Path(os.environ["TOKENIZER_DIR"], RANK_FILE)


def plain_encoding():
    lines = map(bytes.split, rank_file().read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), st.integers(1, 5))
def test_chunking_preserves_pretokenization(text, chunk_size):
    pretokens = [
        p
        for chunk in split_at_safe_boundaries(text, chunk_size)
        for p in regex.findall(SPLIT_PATTERN, chunk)
    ]
    assert pretokens == regex.findall(SPLIT_PATTERN, text)


def test_chunked_encoding_matches_tiktoken_and_round_trips(spark, rng):
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=200)) for _ in range(100)]
    texts += [
        None,
        "",
        texts[0],
        prose(rng, 60_000),
        "a" * 5000,
        " " * 5000 + "x",
        "中" * 5000,
    ]
    bpe = ByteBpe(spark, str(rank_file()), chunk_chars=8)
    reference = plain_encoding()
    encoded_df = make_documents_df(spark, enumerate(texts)).withColumn(
        "ids", bpe.encode("text")
    )
    result_df = encoded_df.select("doc_id", "ids", bpe.decode("ids"))
    non_null_texts = [text or "" for text in texts]
    expected = [
        (n, reference.encode_ordinary(text), text.encode())
        for n, text in enumerate(non_null_texts)
    ]
    assert sorted(map(tuple, result_df.collect())) == expected
    assert result_df.limit(0).collect() == []


def test_handles_oversized_pretoken_invalid_utf8_and_null_ids(spark):
    bpe = tokenizer(spark)
    long_text = concat(repeat(lit(" "), 1_100_000), lit("x"))
    emoji_ids = bpe.encode(lit("🦩"))
    round_trips, decoded_partial, decoded_invalid, decoded_null = (
        spark.range(1, numPartitions=1)
        .select(
            bpe.decode(bpe.encode(long_text)) == long_text.cast("binary"),
            bpe.decode(F.slice(emoji_ids, 1, 1)),
            bpe.decode(bpe.encode(unhex(lit("61ff")).cast("string"))),
            bpe.decode(lit(None).cast("array<int>")),
        )
        .first()
    )
    assert (
        round_trips and decoded_null is None and decoded_invalid.decode() == "a\ufffd"
    )
    assert 0 < len(decoded_partial) < 4 and "🦩".encode().startswith(decoded_partial)
