"""Reachability in a plan's graph, derived from the template alone.

A path through the graph is a walk through the template plus a walk over the links, using one
link for every dependency that *crosses* between a source step and a product step. Links can be
traversed in both directions, so an owner at distance ``d`` in the link graph is reached by every
template walk that ends in its type and crosses at least ``d`` times. Lineage therefore needs
only the distances between owners, not a traversal of the much larger task graph.
"""

from collections import deque
from functools import cache
from itertools import count
from typing import NamedTuple

from cutover.plans.template import Direction, Template
from cutover.vocabulary import OTHER_OWNER_TYPE, OWNER_TYPES, PRODUCT, SOURCE


class Place(NamedTuple):
    """A vertex that exists for every owner of a type: a task, or the owner itself if ``step`` is None."""

    owner_type: str
    step: str | None = None


class Routes:
    """Shortest-path search over a template's graph in one direction."""

    def __init__(self, template: Template, direction: Direction):
        # Edges run from a source to its tasks and from a product's tasks to the product.
        entry_type = SOURCE if direction is Direction.DOWNSTREAM else PRODUCT
        self._onward = {Place(owner_type): [] for owner_type in OWNER_TYPES}
        for step in template.task_steps:
            task = Place(step.type_task, step.id)
            owner = Place(step.type_task)
            adjacent = template.adjacent(step, direction)
            self._onward[task] = [
                Place(other.type_task, other.id) for other in adjacent
            ]
            if step.type_task == entry_type:
                self._onward[owner].append(task)
            else:
                self._onward[task].append(owner)
        self.hops = cache(self.hops)

    def hops(
        self, start: Place, distance: int, linked: bool = True
    ) -> dict[Place, int]:
        """Return the minimum hop count to each vertex reachable at an owner ``distance`` links away.

        If ``linked`` is false, the starting owner has no links, so crossing edges are skipped.
        """
        min_hops = {(start, 0): 0}
        queue = deque(min_hops)
        while queue:
            vertex, crossings = state = queue.popleft()
            for successor in self._onward[vertex]:
                crosses_link = successor.owner_type != vertex.owner_type
                next_state = (successor, min(crossings + crosses_link, distance))
                if next_state not in min_hops and (linked or not crosses_link):
                    min_hops[next_state] = min_hops[state] + 1
                    queue.append(next_state)
        owner_type = owner_type_at_distance(start.owner_type, distance)
        return {
            vertex: hops
            for (vertex, crossings), hops in min_hops.items()
            if crossings == distance and vertex.owner_type == owner_type
        }

    def horizon(self, start: Place) -> int:
        """Return the distance at which the set of reachable vertices converges for each owner type.

        The converged sets are empty unless a cycle in the template crosses between the two types.
        """
        return next(
            distance
            for distance in count()
            if all(
                self.hops(start, depth).keys() == self.hops(start, depth + 2).keys()
                for depth in (distance, distance + 1)
            )
        )


def owner_type_at_distance(owner_type: str, distance: int) -> str:
    """Return the type of the owners ``distance`` links away from an owner of ``owner_type``."""
    return OTHER_OWNER_TYPE[owner_type] if distance % 2 else owner_type
