"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
# Names that collide with the operators' own columns, plus some that require quoting.
CONFLICTING_COLUMNS = (
    *"row id version content fingerprint score shard slot tokens epoch draw path node".split(),
    *"label group size bucket starts n_words position keep document _slice _join_key_0".split(),
    "a.b",
    "with space",
)


def generate_words(num_words: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: object) -> str:
    """Generate seeded random text in sentences of up to eight words."""
    words = generate_words(num_words, seed)
    return " ".join(
        " ".join(words[i : i + 8]).capitalize() + "." for i in range(0, num_words, 8)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows).repartition(
        num_partitions
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, generate_text(80, "shared")),
    (4, generate_text(80, "shared")),
    (4, generate_text(70, "other")),
    (None, generate_text(80, "shared")),
    (None, generate_text(60, "no id")),
    (-(2**63), "x"),
    (2**63 - 2, "é 漢\U0001f600 \x00 <|endoftext|> İΣ"),
    (5, generate_text(60_000, "long")),
    (6, "a" * 20_000),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of ``EDGE_CASE_ROWS`` with the ``CONFLICTING_COLUMNS`` added.

    Its ``source`` and ``lang`` columns contain null and duplicate values.
    """
    extra_columns = {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    source = F.expr("IF(doc_id > 4, 'a', NULL)")
    lang = F.expr("string(nullif(doc_id, 4))")
    return documents(spark, EDGE_CASE_ROWS).withColumns(
        {"source": source, "lang": lang} | extra_columns
    )


def assert_columns_preserved(result_df: DataFrame, *overwritten_columns: str) -> None:
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first().asDict()
    assert {name for name in CONFLICTING_COLUMNS if row[name] != f"own {name}"} == set(
        overwritten_columns
    )
