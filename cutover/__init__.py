"""Spark-based planning and progress analytics for migrating data products to a new platform."""

from cutover.errors import InputError
from cutover.plans.graph import Graph
from cutover.plans.plan import Plan
from cutover.plans.progress import Progress
from cutover.plans.template import Direction, Step, Template
from cutover.session import build_session
from cutover.storage.outputs import Output
from cutover.workspace import Workspace

__all__ = [
    "Direction",
    "Graph",
    "InputError",
    "Output",
    "Plan",
    "Progress",
    "Step",
    "Template",
    "Workspace",
    "build_session",
]
