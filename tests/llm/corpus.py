"""Small synthetic corpora and helpers for the tests."""

import random
import re
from collections import Counter
from contextlib import contextmanager

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key row row_id group salt matches size copies found kept fingerprint length order root "
    "score content payload start end block col a.b"
).split()

SYLLABLES = {
    "en": "th an er on re in ed nd ha at ing ou wh ly".split(),
    "de": "en er ch ein sch ung ge be keit ver ä ü ß tz".split(),
    "es": "ción os as ñ ado ue ll que mente ra do í ez".split(),
    "pt": "ção os as nh ado ão lh que mente ra do ê ez".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate ``num_words`` pseudo-words from the syllables of ``lang``, twelve per line."""
    rng = random.Random(f"{lang}{seed}")
    syllables = SYLLABLES[lang]
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 12]) for start in range(0, num_words, 12)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (9001, None, "en", "a"),
    (9002, "", None, None),
    (9003, " \t\r\n\x0b\x0c", "de", None),
    (9004, "12 34 !?", "en", "a"),
    (9005, "one", None, "b"),
    (9006, "Ünï çødé 😀 \x00 Straße İ <|endoftext|> <s>", "de", "b"),
    (9007, generate_text(7, 60_000), "en", "a"),
    (9008, "x" * 40_000, "en", "a"),
    (None, generate_text(8, 80), "en", "a"),
    (None, generate_text(9, 80), None, None),
    (None, None, None, None),
    *[(9009, generate_text(10, 80), "en", "a")] * 3,
    (9009, generate_text(11, 90), "en", "a"),
    (-(2**63), generate_text(12, 70), "en", "a"),
]


def documents(spark, rows, clashing: bool = True):
    """Create a documents DataFrame, adding ``CONFLICTING_COLUMNS`` if ``clashing`` is true."""
    return with_clashes(spark.createDataFrame(rows, DOCUMENTS_SCHEMA), clashing)


def with_clashes(table, clashing: bool = True):
    extra_columns = [
        f"map('k', '{name}') AS `{name}`"
        for name in CONFLICTING_COLUMNS
        if name not in table.columns
    ]
    return table.selectExpr("*", *extra_columns) if clashing else table


def collect_multiset(table, *columns: str) -> Counter:
    """Collect rows into a Counter for order-independent comparison, including duplicates."""
    return Counter(map(tuple, table.select(*columns or "*").collect()))


def get_physical_plan(table) -> str:
    return table._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def simulate_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins, and use small Arrow batches."""
    return settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        },
    )
