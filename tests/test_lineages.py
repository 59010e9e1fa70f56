"""Group lineages against following parents one by one."""

from __future__ import annotations

import os
import random

import pytest

from threatlake.plans import lineages
from threatlake.plans.tables import Tables


def walked(parents: dict[str, str | None]) -> dict[str, tuple[str, int]]:
    found = {}
    for key in parents:
        path = [key]
        while (parent := parents[path[-1]]) is not None and parent not in path:
            path.append(parent)
        root = path[-1] if parent is None else min(path[path.index(parent):])
        found[key] = root, path.index(root)
    return found


def test_long_lines_trees_and_circles(spark, tmp_path):
    rng = random.Random(6)
    parents = {f"line{i:02}": f"line{i - 1:02}" if i else None for i in range(40)}
    parents |= {f"ring{i}": f"ring{(i + 1) % 7}" for i in range(7)} | {"a-tail": "ring3", "b-tail": "a-tail", "self": "self"}
    parents |= {f"n{i}": rng.choice([None, *[f"n{k}" for k in range(30)]]) for i in range(30)}
    links = spark.createDataFrame(list(parents.items()), "key string, parent string")
    assert {r["key"]: (r["root"], r["generation"]) for r in lineages.lineages(links, str(tmp_path / "x")).collect()} == walked(parents)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_posts_add_up_over_lineages(spark, data_dir, tmp_path, name):
    folder = os.path.join(data_dir, name)
    found = lineages.group_lineages(spark, folder, str(tmp_path)).collect()
    assert {r["group_key"]: (r["root"], r["generation"]) for r in found} == walked({r["group_key"]: r["parent"] for r in found})
    assert sum(r["posts"] for r in found) == Tables(spark, folder).post_records.where("group_name is not null").count()
    for r in found:
        own = [o for o in found if o["root"] == r["root"]]
        assert (r["lineage_groups"], r["lineage_posts"]) == (len(own), sum(o["posts"] for o in own))
