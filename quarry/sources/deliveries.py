"""Files from outside: admitted whole when their columns are as declared, else kept apart whole."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators import tables as T


def verdict(found: StructType, declared: StructType) -> dict:
    """How the columns of a delivery differ from the declared ones. Names compare exactly, case included.

    ``extra``, ``missing`` and ``retyped`` are sorted lists. A delivery is ``accepted`` when its names are the declared
    ones in their order (``in_order``) and none has another type. Whether a column allows nulls does not matter.
    """
    have, want = ({f.name: f.dataType for f in schema} for schema in (found, declared))
    retyped = sorted(c for c in have.keys() & want.keys() if have[c] != want[c])
    in_order = found.names == declared.names
    return {"extra": sorted(have.keys() - want.keys()), "missing": sorted(want.keys() - have.keys()), "retyped": retyped,
            "in_order": in_order, "accepted": in_order and not retyped}


def admit(spark: SparkSession, deliveries: Mapping[str, str], declared: StructType, table: str, held_back: str) -> DataFrame:
    """Load each delivery (name to folder of Parquet files) into ``table``, or keep it in the folder ``held_back``.

    Only the files' own schemas are looked at before a delivery is taken or refused as a whole; nothing is cast,
    reordered or filled in. ``table`` is partitioned by ``delivery``, so loading one again replaces it, also after
    a stop. A refused delivery is written with all its rows and its own columns to a new folder. One row per
    delivery: the verdict, ``n_loaded``, and where it was kept (``held_at``).
    """
    T.create_table(spark, table, {f.name: f.dataType.simpleString() for f in declared} | {"delivery": "string"}, ["delivery"])
    out = []
    for name, path in deliveries.items():
        rows = spark.read.parquet(path)
        found = verdict(rows.schema, declared)
        if found["accepted"]:
            T.replace_slices(spark, table, rows.withColumn("delivery", F.lit(name)), "delivery", [name])
        held_at = None if found["accepted"] else f"{held_back.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
        if held_at:
            rows.write.parquet(held_at)
        loaded = spark.table(table).where(F.col("delivery") == name).count() if found["accepted"] else 0
        out.append((name, found["extra"], found["missing"], found["retyped"], found["in_order"], found["accepted"], loaded, held_at))
    return spark.createDataFrame(out, "delivery string, extra array<string>, missing array<string>, retyped array<string>, "
                                      "in_order boolean, accepted boolean, n_loaded bigint, held_at string")
