"""Helpers for building small test corpora. All texts in this directory are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Output and temporary column names that could collide with columns in a user's table.
CONFLICTING_COLUMNS = (
    "key first salt fields guess path quota row host wrapper document spans file passages score "
    "kept component_id count a.b"
).split()

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ta ne ru sa".split(),
    "bb": "sch ung ber ei tz ach ö".split(),
    "cc": "ой да ни ко ст ре вы".split(),
}


def make_df(spark, rows, schema="doc_id long, text string", partitions=3):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def make_documents_df(spark, texts, partitions=3):
    return make_df(spark, enumerate(texts), partitions=partitions)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples, with nulls last."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def words(seed, n_words, language="aa"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(n_words)
    ]


def generate_text(seed, n_words, language="aa"):
    return " ".join(words(seed, n_words, language))


def find_connected_components(nodes, edges):
    """Find connected components by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    while unconverged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in unconverged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
