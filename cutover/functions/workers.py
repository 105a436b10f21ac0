"""Support for the few steps that run in Python workers."""

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame


def register_pickle_by_value(module_name: str) -> None:
    """Send a module's code along with the tasks that use it.

    Executors then need no installed copy of this package. What the module runs in a worker
    may only use third-party packages, and functions and classes of other shipped modules.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def repartition_for_parsing(files: DataFrame) -> DataFrame:
    """Give every core some files to parse.

    Parsing costs far more than reading, and the rows of a small scan may all lie in one of
    its partitions. A scan with more partitions than there are cores is left alone.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(cores) if files.rdd.getNumPartitions() <= cores else files
