"""Access to a data directory that holds the input tables under their standard names."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from cutover.plans.plan import Plan
from cutover.plans.progress import Progress
from cutover.plans.template import Template
from cutover.session import run_concurrently, apply_tuning
from cutover.sources import schemas
from cutover.sources.folders import files_in_folder
from cutover.sources.register import normalize_headers
from cutover.sources.schemas import InputSchema
from cutover.sources.tables import read_table
from cutover.sources.template_files import read_steps, template_files_in_folder
from cutover.storage import files
from cutover.storage.outputs import Output
from cutover.storage.scratch import new_scratch_path

OUTPUT_SETTING = "spark.cutover.output"
STRICT_SETTING = "spark.cutover.strict"

_FOLDER_READERS = {
    schemas.CATALOG_WORKBOOKS.name: partial(
        files_in_folder, pattern="*.xlsx", number="file_id"
    ),
    schemas.STATUS_WORKBOOKS.name: partial(
        files_in_folder, pattern="*.xlsx", number="batch_seq"
    ),
    schemas.TEMPLATE_FILES.name: template_files_in_folder,
}


class Workspace:
    """Lazily reads ``<data_dir>/<table name>.parquet`` and validates its schema.

    If the Parquet table is missing, the template falls back to ``task_template.json``, and
    workbooks and draft templates fall back to files in a folder named after the table.

    Creating a workspace also applies any recommended SQL settings not already set on the session.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = apply_tuning(spark)
        self.data_dir = data_dir

    def table(self, schema: InputSchema) -> DataFrame:
        """Read one of the input tables defined in ``cutover.sources.schemas``."""
        path = f"{self.data_dir}/{schema.name}"
        if schema.name in _FOLDER_READERS and self._stands_in_for_table(path, schema):
            return _FOLDER_READERS[schema.name](self.spark, path)
        if schema is schemas.TEMPLATE and self._stands_in_for_table(
            f"{path}.json", schema
        ):
            return read_steps(self.spark, f"{path}.json")
        return read_table(self.spark, f"{path}.parquet", schema)

    def output(self, job_name: str) -> Output:
        """Return the job's output, under ``OUTPUT_SETTING`` if set or in a new scratch folder."""
        output_root = self.spark.conf.get(OUTPUT_SETTING, None)
        output_dir = (
            f"{output_root}/{job_name}"
            if output_root
            else new_scratch_path(self.spark, job_name)
        )
        strict = self.spark.conf.get(STRICT_SETTING, "false").lower() == "true"
        return Output(self.spark, output_dir, strict)

    @cached_property
    def catalog(self) -> DataFrame:
        """The product catalog."""
        return self.table(schemas.CATALOG)

    @cached_property
    def register(self) -> DataFrame:
        """The newer register export, normalized to the catalog schema."""
        return normalize_headers(self.table(schemas.REGISTER))

    @cached_property
    def updates(self) -> DataFrame:
        """The status update log."""
        return self.table(schemas.UPDATES)

    @cached_property
    def template(self) -> Template:
        """The active task template."""
        return Template.from_table(self.table(schemas.TEMPLATE))

    @cached_property
    def plan(self) -> Plan:
        """The plan built by applying the template to the catalog."""
        return Plan(
            *run_concurrently(self.spark, lambda: self.catalog, lambda: self.template)
        )

    @cached_property
    def bare_plan(self) -> Plan:
        """A plan with only sources, products and links, for queries that need no template."""
        return Plan(self.catalog)

    @cached_property
    def progress(self) -> Progress:
        """The plan with all status updates applied."""
        return Progress(
            *run_concurrently(self.spark, lambda: self.plan, lambda: self.updates)
        )

    @cached_property
    def task_statuses(self) -> DataFrame:
        """A lazy version of ``progress.tasks``, for queries that read it only once."""
        inputs = run_concurrently(self.spark, lambda: self.plan, lambda: self.updates)
        return Progress(*inputs, lazy=True).tasks

    def _stands_in_for_table(self, fallback_path: str, schema: InputSchema) -> bool:
        table_path = f"{self.data_dir}/{schema.name}.parquet"
        return not files.exists(self.spark, table_path) and files.exists(
            self.spark, fallback_path
        )
