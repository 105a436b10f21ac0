"""Input schemas for the corpus tables, and a reader that loads them from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cutover.session import apply_tuning
from cutover.sources.schemas import InputSchema
from cutover.sources.tables import read_table

DOCUMENTS = InputSchema(
    "documents",
    required={"doc_id": "bigint", "text": "string"},
    optional={"lang": "string", "source": "string", "n_chars": "bigint"},
)
LABELS = InputSchema("labels", required={"doc_id": "bigint", "toxic": "bigint"})
EMBEDDINGS = InputSchema("embeddings", required={"vec_id": "bigint"})
LABELLED_EMBEDDINGS = InputSchema(
    "embeddings", required={"vec_id": "bigint", "label": "bigint"}
)
BENCHMARK = InputSchema("benchmark", required={"text": "string"})
PAGES = InputSchema(
    "pages", required={"page_id": "bigint", "url": "string", "html": "string"}
)
CONVERSATIONS = InputSchema(
    "conversations",
    required={
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
)


def read(spark: SparkSession, data_dir: str, table: InputSchema) -> DataFrame:
    """Apply the recommended session settings and read ``<data_dir>/<table name>.parquet``."""
    return read_table(apply_tuning(spark), f"{data_dir}/{table.name}.parquet", table)
