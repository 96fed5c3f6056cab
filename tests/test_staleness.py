"""Staleness on a made-up lineage: every cause by itself, and where each began."""

from collections import defaultdict
from datetime import datetime

from quarry.plans import staleness


def key(name):
    return f'["{name}"]'


def lineage(spark, cat, deps, events, tags):
    """``cat``: name -> (is_source, code_version, partitions_def); ``events``: (id, name, observed?)."""
    kinds = {True: "ASSET_OBSERVATION", False: "ASSET_MATERIALIZATION"}
    return (spark.createDataFrame([(key(k), *v) for k, v in cat.items()],
                                  "asset_key string, is_source boolean, code_version string, partitions_def string"),
            spark.createDataFrame([(key(p), key(c)) for p, c in deps], "parent_key string, child_key string"),
            spark.createDataFrame([(i, key(k), kinds[o], datetime(2024, 1, 1)) for i, k, o in events],
                                  "id long, asset_key string, event_type string, timestamp timestamp_ntz"),
            spark.createDataFrame(tags, "event_id long, key string, value string"))


def inputs(event, **versions):
    return [(event, f"sys/input_data_version/{k}", v) for k, v in versions.items()]


CATALOG = {"src": (True, None, None), "quiet": (True, None, None), "same": (False, "v1", None), "code": (False, "v2", None),
           "nocode": (False, "v2", None), "below": (False, None, None), "late": (False, None, None), "lost": (False, None, None),
           "gone": (False, None, None), "parts": (False, "v2", "daily"), "under": (False, "v2", None), "never": (False, "v1", None),
           "child": (False, None, None), "self": (False, None, None)}
DEPS = [("src", "late"), ("quiet", "same"), ("code", "below"), ("late", "lost"), ("same", "lost"), ("parts", "under"),
        ("never", "child"), ("self", "self"), ("below", "below")]
EVENTS = [(1, "src", True), (2, "same", False), (3, "code", False), (4, "nocode", False), (5, "below", False), (6, "late", False),
          (7, "lost", False), (8, "gone", False), (9, "parts", False), (10, "under", False), (11, "child", False), (12, "src", True),
          (13, "self", False), (14, "late", True)]
TAGS = [(1, "sys/data_version", "S1"), (12, "sys/data_version", "S2"), (2, "sys/code_version", "v1"), (3, "sys/code_version", "v1"),
        (3, "sys/data_version", "C"), (9, "sys/code_version", "v1"), (10, "sys/code_version", "v1"), *inputs(2, quiet="INITIAL"),
        *inputs(5, code="C"), *inputs(6, src="S1"), *inputs(8, src="S1"), *inputs(11, never="NULL")]


def test_each_cause(spark):
    status, _ = staleness.stale_causes(*lineage(spark, CATALOG, DEPS, EVENTS, TAGS))
    got = {r["asset_key"]: (r["status"], r["causes"]) for r in status.collect()}
    assert got == {key(k): v for k, v in {
        "src": ("FRESH", []), "quiet": ("FRESH", []),                # sources, one of them never observed
        "same": ("FRESH", []), "nocode": ("FRESH", []),              # a code version that was not recorded does not differ
        "code": ("STALE", ["CODE"]), "below": ("STALE", ["DATA"]),   # the parent is stale
        "late": ("STALE", ["DATA"]),                                 # the source has a newer version
        "lost": ("STALE", ["DATA", "DEPENDENCIES"]),                 # nothing recorded: `late` is stale, `same` is not
        "gone": ("STALE", ["DEPENDENCIES"]),                         # recorded for a dataset that is no parent
        "parts": ("FRESH", []), "under": ("FRESH", []), "never": ("MISSING", []), "child": ("FRESH", []), "self": ("FRESH", [])}.items()}


def by_hand(status, parents):
    """Walks up from each stale dataset along its stale parents."""
    causes, up = {r["asset_key"]: r["causes"] for r in status if r["status"] == "STALE"}, defaultdict(list)
    for r in parents:
        up[r["asset_key"]].append(r)
    out = {}
    for start in causes:
        todo, seen = [(start, 0)], set()
        while todo:
            at, d = todo.pop(0)
            if at in seen:
                continue
            seen.add(at)
            found = [(at, c, d) for c in causes[at] if c != "DATA"] + [
                (p["parent_key"], "DATA", d + 1) for p in up[at] if p["changed"] and not p["parent_stale"]]
            for cause, category, distance in found:
                place = (start, cause, category)
                out[place] = min(distance, out.get(place, distance))
            todo += [(p["parent_key"], d + 1) for p in up[at] if p["parent_stale"]]
    return out


def test_root_causes(spark):
    deps = [*DEPS, ("lost", "last"), ("late", "last"), ("below", "last")]
    cat = CATALOG | {"last": (False, None, None)}
    status, parents = staleness.stale_causes(*lineage(spark, cat, deps, [*EVENTS, (20, "last", False)], TAGS))
    got = {tuple(r)[:3]: r["distance"] for r in staleness.root_causes(status, parents).collect()}
    assert got == by_hand(status.collect(), parents.collect())
    assert {k[1:]: d for k, d in got.items() if k[0] == key("last")} == {
        (key("code"), "CODE"): 2, (key("src"), "DATA"): 2, (key("lost"), "DEPENDENCIES"): 1}
    stale = {r["asset_key"] for r in status.where("status = 'STALE'").collect()}
    assert {k[0] for k in got} == stale
