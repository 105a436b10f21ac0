"""The queues of teams that are small enough for one task, served side by side."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cutover.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def schedule_waves(
    owners: pa.Table, steps: list[dict], waves: list[int], capacity: int
) -> pa.Table:
    """Put the sprints of the tasks of ``waves`` into the ``ends`` of the ``owners`` of whole teams.

    A step has its ``id`` and the places that it ``reads`` in ``linked_ends`` followed by ``ends``.
    Tasks of earlier waves hold their sprints already.
    """
    wave_of = _to_matrix(owners["waves"])
    known = np.hstack([_to_matrix(owners["linked_ends"]), _to_matrix(owners["ends"])])
    sprints = known[:, -len(steps) :]
    names = owners["worked_on"].combine_chunks()
    step_ids = pa.array([step["id"] for step in steps], names.type)

    # The places of all teams lie on one line, so far apart that no queue reaches the next.
    teams = owners["scrum_team"].combine_chunks().dictionary_encode().indices
    team_no = teams.fill_null(-1).to_numpy().astype(np.int64)
    origin = team_no * (
        int(known.max(where=np.isfinite(known), initial=0)) + sprints.size
    )
    capacity = min(capacity, sprints.size)

    def openings(rows: np.ndarray, slots: np.ndarray) -> np.ndarray:
        return (origin[rows] + sprints[rows, slots].astype(np.int64) - 1) * capacity

    in_team = (team_no >= 0)[:, None]
    taken = _assign_free_slots(openings(*np.nonzero(in_team & (wave_of < waves[0]))))
    for wave in waves:
        due = wave_of == wave
        for slot in np.flatnonzero(due.any(axis=0)):
            earlier = known[np.ix_(due[:, slot], steps[slot]["reads"])]
            sprints[due[:, slot], slot] = np.fmax.reduce(earlier, axis=1, initial=0) + 1
        rows, slots = np.nonzero(in_team & due)
        ids = pc.binary_join_element_wise(
            names.take(rows), step_ids.take(slots), pa.scalar("_", names.type)
        )
        wanted = openings(rows, slots)
        order = [("opening", "ascending"), ("id_task", "ascending")]
        turns = pc.sort_indices(
            pa.table({"opening": wanted, "id_task": ids}), order
        ).to_numpy()
        before = taken
        taken = _assign_free_slots(np.concatenate([taken, wanted]))
        places = np.setdiff1d(taken, before, assume_unique=True)
        sprints[rows[turns], slots[turns]] = (
            places // capacity - origin[rows[turns]] + 1
        )

    offsets = np.arange(0, sprints.size + 1, len(steps))
    values = pa.array(sprints.ravel(), from_pandas=True)
    ends = pa.ListArray.from_arrays(offsets, values, owners["ends"].type)
    return owners.drop_columns(["linked_ends", "ends"]).append_column("ends", ends)


def _assign_free_slots(openings: np.ndarray) -> np.ndarray:
    """The places taken, in order, if each task gets the first free one from its opening on."""
    n_before = np.arange(len(openings))
    return np.maximum.accumulate(np.sort(openings) - n_before) + n_before


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix, with NaN for null."""
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(len(lists), len(values) // len(lists))
