"""Build the task report's ``depends_on`` column: a sorted array of each task's direct prerequisites.

This is the only value whose size grows with the catalogue, since a task of a widely used source
depends on all its products. It is built only for the report; analyses use ``Plan.follow``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.joins import broadcast_if_small, splittable_join
from cutover.functions.ordering import add_row_number
from cutover.plans.plan import OWNER_KEY, Plan, task_id
from cutover.plans.template import Direction

# Maximum number of entries to collect and sort in a single group.
LIST_CHUNK_SIZE = 20_000


def tasks_with_prerequisites(
    plan: Plan, limit: int | None = None, piece_size: int = LIST_CHUNK_SIZE
) -> DataFrame:
    """Return the plan's tasks with ``depends_on``, optionally truncated to ``limit`` entries.

    A regular owner's neighbours are collected once for all its tasks. For a *hub*, an owner
    with more than ``piece_size`` links, the lists are sorted across the cluster in chunks that
    then only need to be concatenated.
    """
    hubs = plan.owners.filter(F.col("n_links") > piece_size)
    if hubs.isEmpty():
        tasks = _with_collected_lists(plan, plan.owners, plan.neighbours)
    else:
        non_hubs = plan.owners.filter(F.col("n_links") <= piece_size)
        neighbours = splittable_join(
            plan.neighbours, broadcast_if_small(hubs), OWNER_KEY, "anti"
        )
        tasks = _with_collected_lists(plan, non_hubs, neighbours).unionByName(
            _with_chunked_lists(plan, hubs, limit, piece_size)
        )
    return (
        tasks.withColumn("depends_on", F.slice("depends_on", 1, limit))
        if limit
        else tasks
    )


def _with_collected_lists(
    plan: Plan, owners: DataFrame, neighbours: DataFrame
) -> DataFrame:
    def build_linked_ids(step: Column) -> Column:
        return F.transform(
            F.coalesce("linked", F.array()), lambda owner: task_id(owner, step)
        )

    same_owner_steps, linked_steps = plan.adjacent_steps(Direction.UPSTREAM)
    same_owner_ids = F.transform(same_owner_steps, partial(task_id, "worked_on"))
    linked_ids = F.flatten(F.transform(linked_steps, build_linked_ids))
    neighbour_lists = neighbours.groupBy(*OWNER_KEY).agg(
        F.collect_list("neighbour").alias("linked")
    )
    tasks = plan.tasks_of(
        owners.join(neighbour_lists.hint("merge"), list(OWNER_KEY), "left")
    )
    return tasks.withColumn(
        "depends_on", F.sort_array(F.concat(same_owner_ids, linked_ids))
    ).drop("linked")


def _with_chunked_lists(
    plan: Plan, hubs: DataFrame, limit: int | None, size: int
) -> DataFrame:
    tasks = plan.tasks_of(hubs)
    task_ids = broadcast_if_small(tasks.select("id_task"))
    dependencies = splittable_join(plan.dependencies, task_ids, ["id_task"], "semi")
    entries = add_row_number(dependencies, ["id_task"], ["prerequisite"], "entry_no")
    sorted_chunks = F.sort_array(F.collect_list(F.struct("piece_no", "piece")))["piece"]
    prerequisite_lists = (
        (entries.filter(F.col("entry_no") <= limit) if limit else entries)
        .groupBy("id_task", F.ceil(F.col("entry_no") / size).alias("piece_no"))
        .agg(F.sort_array(F.collect_list("prerequisite")).alias("piece"))
        .groupBy("id_task")
        .agg(F.flatten(sorted_chunks).alias("depends_on"))
    )
    tasks_with_lists = tasks.join(prerequisite_lists.hint("merge"), "id_task", "left")
    return tasks_with_lists.withColumn(
        "depends_on", F.coalesce("depends_on", F.array())
    )
