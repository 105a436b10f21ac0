"""Constants shared by plans, reports and graph files."""

# Vertex types. Sources and products own tasks.
SOURCE = "SOURCE"
PRODUCT = "PRODUCT"
TASK = "TASK"
OWNER_TYPES = (SOURCE, PRODUCT)
OTHER_OWNER_TYPE = {SOURCE: PRODUCT, PRODUCT: SOURCE}

# Edge types and their (start, end) vertex types.
SOURCE_PRODUCT = "SOURCE_PRODUCT"
SOURCE_TASK = "SOURCE_TASK"
PRODUCT_TASK = "PRODUCT_TASK"
TASK_DEPENDENCY = "TASK_DEPENDENCY"
EDGE_ENDPOINT_TYPES = {
    SOURCE_PRODUCT: (SOURCE, PRODUCT),
    SOURCE_TASK: (SOURCE, TASK),
    PRODUCT_TASK: (TASK, PRODUCT),
    TASK_DEPENDENCY: (TASK, TASK),
}

# The standard task statuses, in display order. Teams may also report arbitrary custom statuses.
DONE = "done"
COMMITTED = "committed"
READY = "ready"
WAITING = "waiting"
STATUSES = (DONE, COMMITTED, READY, WAITING)

# Delimiter for lists stored as a single string value.
LIST_SEPARATOR = "|"
