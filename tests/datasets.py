"""Small input tables for tests. All names and data quality issues are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cutover.sources import schemas

Tables = dict[str, list[tuple]]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_COLUMNS_BY_TABLE = {
    schema.name: schema.columns
    for schema in vars(schemas).values()
    if isinstance(schema, schemas.InputSchema)
}
_COLUMNS_BY_TABLE["register_export"] |= {"dossiernr": "double"}

TEMPLATE = [
    ("1", "Copy curated history", "SOURCE", []),
    ("2", "Copy raw history", "SOURCE", ["1"]),
    ("3", "Feed curated layer", "SOURCE", ["2"]),
    ("4", "Feed raw layer", "SOURCE", ["3"]),
    ("5", "Repoint inputs", "PRODUCT", ["2"]),
    ("6", "Go live", "PRODUCT", ["4", "5"]),
    ("7", "Retire old feed", "SOURCE", ["6"]),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    'a "quoted", \\ name',
    "two\nlines",
    "carriage\r\nreturn\r",
    "lone\rreturn",
    "=SUM(A1)",
    "007",
    "null",
    "#hash",
    "<b>&amp;</b> _x0041_ \x01",
    "größe 在庫 \N{BAR CHART}",
    "\N{FULLWIDTH TILDE} sorts after an emoji only in UTF-16",
    "\N{BAR CHART}" * 40_000,
]


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named input schema; omitted trailing columns are null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in _COLUMNS_BY_TABLE[name].items()
        }
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Return the result of ``table`` as a DataFrame."""
    return spark.createDataFrame(table(name, rows))


def write(tables: Mapping[str, list[tuple]], folder: Path) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    for name in _COLUMNS_BY_TABLE:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def empty() -> Tables:
    """Return a dataset in which every table is empty."""
    return {}


def untouched() -> Tables:
    """Return the ``small`` dataset without status updates."""
    return {**small(), "status_updates": []}


def small() -> Tables:
    """Return a 28-task dataset, small enough to verify by hand. Updates have no timestamps."""
    first_batch = [
        *((f"CRM_{step}", "done") for step in "1234"),
        ("ERP_1", "done"),
        ("ERP_2", "committed"),
        ("ERP_2", "done"),
        ("ERP_3", "committed"),
        ("HR_1", "committed"),
        ("100_5", "committed"),
    ]
    second_batch = [
        ("HR_1", "done"),
        ("200_5", "done"),
        ("100_5", None),
        ("300_6", "done"),
    ]
    return {
        "task_template": TEMPLATE,
        "product_catalog": [
            ("100", "Sales report", "active", "CRM | ERP"),
            ("200", "Risk feed", "active", "ERP"),
            ("300", "Sales report", "retired", "HR|HR"),
            ("400", "Ledger", "active", "WEB"),
        ],
        "status_updates": [
            (*update, batch_seq, row_seq)
            for batch_seq, updates in enumerate([first_batch, second_batch])
            for row_seq, update in enumerate(updates)
        ],
    }


def odd() -> Tables:
    """Return dirty data with an invalid template whose steps switch owner type three times."""
    template = [
        *TEMPLATE,
        ("8", None, "PRODUCT", ["7", "7", None, "undefined", "x"]),
        ("sign_off", "Sign off", "PRODUCT", None),
        ("x", "Of no known type", "TEAM", ["1", "undefined"]),
    ]
    return generate_dirty_tables(template, seed=1)


def tangled() -> Tables:
    """Return dirty data with a template that has cycles and step IDs sharing a suffix."""
    template = [
        ("1", "Start", "SOURCE", []),
        ("a_1", "Loop across links", "SOURCE", ["1", "3"]),
        ("2", "Prepare", "PRODUCT", ["1"]),
        ("3", "Loop back", "PRODUCT", ["a_1", "2"]),
        ("4", "Wait for itself", "PRODUCT", ["4", "2"]),
        ("5", "Loop within", "SOURCE", ["6"]),
        ("6", "Loop within again", "SOURCE", ["5", "4"]),
    ]
    return generate_dirty_tables(template, seed=2)


def generate_dirty_tables(template: list[tuple], seed: int) -> Tables:
    """Generate random dirty data matching ``template`` for all tables except the workbooks."""
    rng = random.Random(seed)
    catalog, register = _generate_catalog_and_register(rng)
    owners_by_type = {
        "PRODUCT": sorted({row[0] for row in catalog} - {None}),
        "SOURCE": sorted(
            {name.strip() for row in catalog for name in (row[3] or "").split("|")}
        ),
    }
    task_ids = [
        f"{owner}_{step[0]}"
        for step in template
        for owner in owners_by_type.get(step[2], ["CRM"])
    ]
    requested_names = [
        None,
        "nobody",
        " CRM",
        "",
        "CRM",
        "CRM",
        "101",
        "CRM_1",
        "900",
        "c1",
        *task_ids[::17],
    ]
    return {
        "task_template": template,
        "product_catalog": catalog,
        "status_updates": _generate_updates(rng, task_ids),
        "register_export": register,
        "inspect_requests": [
            (owner_type, name)
            for owner_type in owners_by_type
            for name in requested_names
        ],
        "template_files": [
            (file_id, f"{file_id}.json", text)
            for file_id, text in enumerate(_generate_template_drafts(rng))
        ],
    }


def _generate_catalog_and_register(
    rng: random.Random,
) -> tuple[list[tuple], list[tuple]]:
    choice = rng.choice
    source_names = [
        "CRM",
        "\tCRM\N{NO-BREAK SPACE}",
        "crm",
        "C-R M",
        "ÉRP_2",
        "érp2",
        "",
        "HR;WEB",
    ]
    # Source names that collide with a product ID or a task ID, or contain only separators.
    source_names += ["101", "CRM_1", "_", "-"]

    def make_row(id_product, sources: str | None) -> tuple:
        name = choice(EDGE_CASE_TEXTS)
        status = choice([None, "active", "retired"])
        labels = [
            choice([None, "", f"{prefix}1", f"{prefix}2"])
            for prefix in ("At", "By", "Team", "PO")
        ]
        consumers = choice([None, "", "Audit", " Audit |Risk||risk", "Risk|Branch"])
        return id_product, name, status, sources, *labels, consumers

    def sample_sources() -> str:
        return "|".join(rng.choices(source_names, k=rng.randint(1, 5)))

    product_ids = [str(number) for number in range(100, 124)] + [
        "12355",
        "0100",
        "100_2",
        "100 ",
        "",
    ]
    catalog = [
        make_row(id_product, sample_sources())
        for id_product in [*product_ids, *product_ids[:4]]
    ]
    catalog += [make_row(f"c{i}", f"S{i}|S{i + 1}") for i in range(4)]
    catalog += [make_row("900", None), make_row(None, "ONLY_WITHOUT_ID"), *catalog[:3]]
    catalog += [
        (f"n{i}", name, "active", "B|C|D" if i % 2 else "A|B|C|D")
        for i, name in enumerate(EDGE_CASE_TEXTS)
    ]
    register_ids = [
        100.0,
        101.0,
        101.0,
        12345678.0,
        123.5,
        -7.0,
        None,
        float("nan"),
        float("inf"),
    ]
    register = [
        make_row(register_id, sample_sources() + "|NEW") for register_id in register_ids
    ]
    register += [
        (110.0, *catalog[10][1:]),
        make_row(900.0, "S0"),
        make_row(111.0, None),
    ]
    return catalog, register + register[:2]


def _generate_updates(rng: random.Random, task_ids: list[str]) -> list[tuple]:
    choice = rng.choice

    def sample_timestamp() -> datetime | None:
        """Sample mostly near week boundaries, so timestamps are often exactly one sprint apart."""
        day = 7 * rng.randrange(26) + choice([0, 1])
        microsecond = choice([0, 0, 1, 86_399_999_999, rng.randrange(86_400_000_000)])
        timestamp = datetime(2024, 12, 1) + timedelta(
            days=day, microseconds=microsecond
        )
        return timestamp if rng.random() < 0.9 else None

    updated_ids = rng.choices(task_ids, k=len(task_ids)) * 3 + ["CRM_1"] * 60
    updated_ids += [
        None,
        None,
        "crm_1",
        " 101_5",
        "101",
        "NOPE_1",
        "C\N{EM SPACE}RM-1",
        "CRM_1\n",
    ] * 2
    statuses = (
        ["done"] * 9
        + ["committed"] * 6
        + ["ready", "waiting", None, None, "Done", "done ", ""]
    )
    positions = [(2**33 * batch, row) for batch in range(40) for row in range(99)]
    rng.shuffle(positions)
    updates = [
        (task_id, choice(statuses), *position, sample_timestamp())
        for task_id, position in zip(updated_ids, positions)
    ]
    return updates + updates[::7]


def _generate_template_drafts(rng: random.Random) -> list[str | None]:
    def make_draft(n_steps: int, acyclic: bool) -> str:
        step_ids = [number if number % 3 else f"s{number}" for number in range(n_steps)]
        max_dependencies = 3 if acyclic else 1
        steps = [
            {
                "id_task": step_id,
                "type_task": rng.choice(["SOURCE", "PRODUCT"]),
                "depends_on": rng.choices(
                    step_ids[:i] if acyclic else step_ids, k=min(i, max_dependencies)
                ),
            }
            for i, step_id in enumerate(step_ids)
        ]
        return json.dumps(rng.sample(steps, n_steps), indent=n_steps % 2 or None)

    return [
        *(
            make_draft(n_steps, acyclic)
            for n_steps in (1, 6, 13, 40)
            for acyclic in (True, False)
        ),
        *(None, "", "null", "[]", " [ ]\n", "[{}]", "[1]", "[null]", "[[]]"),
        *('"[]"', "[] []", "[], []", "[]]", '[{"extra": NaN}]'),
        '{"id_task": "1"}',
        '[{"id_task": "1"}',
        '[{"id_task": "1"},]',
        "[{'id_task': '1'}]",
        '[], "steps": []',
        '[{"id_task": 1.0}]',
        '[{"id_task": 1e2}]',
        '[{"id_task": true}]',
        '[{"description": {"a": 1}}]',
        '[{"type_task": ["SOURCE"]}]',
        '[{"id_task": "1", "depends_on": "2"}]',
        '[{"id_task": "1", "depends_on": "[]"}]',
        '[{"id_task": "1", "depends_on": {}}]',
        '[{"id_task": "1", "depends_on": [["2"]]}]',
        '[{"id_task": "1", "depends_on": [0.5]}]',
        '[{"id_task": "1"}, 2, {"id_task": "3"}]',
        '[{"ID_TASK": "1", "extra": {"id_task": [true]}, "depends_on": ["1", null, "1"]}]',
        '[{"id_task": 18446744073709551615, "description": -3, "type_task": 0}]',
        '[{"id_task": null, "description": null, "depends_on": null}]',
        '[{"id_task": "a", "depends_on": ["b "]}, {"id_task": "b", "depends_on": ["a"]},'
        ' {"id_task": "a", "description": "\\u00e9", "type_task": "source", "depends_on": ["b"]}]',
    ]
