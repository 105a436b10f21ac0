"""Column mappings for the product register, which exports the catalogue with Dutch column names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.errors import InputError
from cutover.sources.schemas import CATALOG

# Maps the register's spreadsheet headers to catalogue columns.
SHEET_HEADERS = {
    "Dossiernr.": "id_product",
    "Omschrijving": "name_product",
    "Locatie": "location",
    "Interne/Externe levering": "in_external_delivery",
    "Scrumteam": "scrum_team",
    "PO-er scrumteam": "po",
    "Afnemers": "consumers",
    "Bronnen": "source_systems",
    "Status": "status_product",
}

# The same mapping for the column names in the register's table export.
EXPORT_HEADERS = {
    "dossiernr": "id_product",
    "omschrijving": "name_product",
    "locatie": "location",
    "interne_externe_levering": "in_external_delivery",
    "scrumteam": "scrum_team",
    "po_er_scrumteam": "po",
    "afnemers": "consumers",
    "bronnen": "source_systems",
    "status": "status_product",
}


def normalize_headers(
    df: DataFrame, headers: Mapping[str, str] = EXPORT_HEADERS
) -> DataFrame:
    """Rename register columns using ``headers`` and conform to the catalogue schema, with string ids.

    Unmapped columns are dropped; values and rows are otherwise unchanged.
    """
    missing = [header for header in headers if header not in df.columns]
    if missing:
        raise InputError(f"the register lacks the column(s) {', '.join(missing)}")
    renamed_df = df.select(
        [F.col(f"`{header}`").alias(name) for header, name in headers.items()]
    )
    return CATALOG.conform(renamed_df).select(*CATALOG.columns)
