"""quarry: Spark-native operators for partitioned datasets, their history and their lineage.

Every operator is a plain ``DataFrame -> DataFrame`` function (or a reader or writer) built from the
public DataFrame API, so Catalyst plans it and the work runs on the cluster, never on the driver.
"""

__version__ = "0.1.0"
