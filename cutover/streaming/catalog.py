"""Generate tasks from a stream of catalog rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.plans import catalog as catalogs
from cutover.plans.plan import OWNER_KEY, require_distinct_ids, generate_tasks
from cutover.plans.template import Template
from cutover.storage.outputs import Output
from cutover.storage.scratch import materialize
from cutover.streaming.running import FIRST_INCREMENT, StreamingJob, for_each_increment
from cutover.vocabulary import PRODUCT, SOURCE

_TASK_COLUMNS = ("id_task", "description", *OWNER_KEY)
_TASK_SCHEMA = ", ".join(f"{column} string" for column in _TASK_COLUMNS)


def catalog_tasks(
    template: Template,
    catalog_df: DataFrame,
    output: Output,
    interval: str | None = None,
) -> StreamingJob:
    """Append the tasks for each source and product to ``tasks`` the first time it appears.

    Each micro-batch looks up its owners in the ``owners`` table; stored tasks are read only if that
    table is missing. It writes its own partition before recording the new owners, so a retry after
    a restart creates no duplicates. Rows without an ID are quarantined.
    """
    owners_table = output.bucketed_table(
        "owners", "type_task string, worked_on string", OWNER_KEY
    )

    def append_batch(batch_df: DataFrame, batch_label: str) -> None:
        if owners_table.has(batch_label):
            return
        if batch_label != FIRST_INCREMENT and not owners_table.exists():
            existing_tasks_df = output.read_deliveries(
                "tasks", _TASK_SCHEMA, but=batch_label
            )
            owners_table.replace(existing_tasks_df.select(*OWNER_KEY).distinct())
        output.for_delivery(batch_label).quarantine(
            "catalog_rows", catalogs.rows_without_id(batch_df)
        )
        batch_owners_df = owners_table.look_up(
            materialize(_extract_owners(batch_df)), keep_missing=True
        )
        new_owners_df = materialize(
            batch_owners_df.filter(F.isnull("stored")).select(*OWNER_KEY)
        )
        tasks_df = generate_tasks(template, new_owners_df).select(*_TASK_COLUMNS)
        output.write(f"tasks/delivery={batch_label}", tasks_df)
        owners_table.upsert(new_owners_df, batch_label)

    def read_tasks() -> DataFrame:
        tasks_df = output.read_deliveries("tasks", _TASK_SCHEMA)
        require_distinct_ids(template, tasks_df)
        return tasks_df

    return StreamingJob(
        [for_each_increment(catalog_df, append_batch, output, "tasks", interval)],
        read_tasks,
    )


def _extract_owners(catalog_df: DataFrame) -> DataFrame:
    products_df = catalogs.rows_with_id(catalog_df).select(F.lit(PRODUCT), "id_product")
    sources_df = catalogs.get_source_listings(catalog_df).select(
        F.lit(SOURCE), "source"
    )
    return products_df.union(sources_df).toDF(*OWNER_KEY).distinct()
