"""Small synthetic corpora and pure Python reference implementations of the shared text rules."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """
    score size ids decoded lang_pred doc_key row spans lines removed chunks hash n_lines n_words
    n_removed digest member component_id target taken epoch slot weight count locator file kept
    norm rank group block _screen_slot _screen_bits _place _salt _key
""".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_words(seed, count, vocabulary_size=5000):
    """Return a list of random synthetic words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary_size)}" for _ in range(count)]


def make_documents_table(rows):
    """Build an Arrow documents table from tuples of values for its leading columns."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def documents(spark, rows):
    """Build a documents DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(make_documents_table(rows)).coalesce(3)
    )


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))


def read_parquet_rows(directory, table_name="documents"):
    return pq.read_table(f"{directory}/{table_name}.parquet").to_pylist()


def collect_by_doc_id(df, *columns):
    """Map each ``doc_id`` to its column value (a tuple if several), asserting IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def capture_executed_plans(spark, action):
    """Run an action and return its executed physical plans as text."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    spark.range(1).count()
    listener_bus.waitUntilEmpty()
    first_id = status_store.executionsList().last().executionId() + 1
    action()
    listener_bus.waitUntilEmpty()
    executions = map(
        status_store.execution,
        range(first_id, status_store.executionsList().last().executionId() + 1),
    )
    return "\n".join(
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )
