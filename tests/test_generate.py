"""Seeded generators: partition independence, value ranges, dependencies and foreign keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.sources.delimited import scan_delimited
from quarry.sources.generate import (ForeignKey, IntegerField, LabelField, ListField, MinuteField,
                                     TableSpec, as_lines, generate_records, generate_star_schema,
                                     table_sizes)

FIELDS = [
    IntegerField("qty", low=3, high=9),
    LabelField("city", count=12),
    LabelField("region", count=4, depends_on="city"),
    MinuteField("at", years=2, end="2021-06-01 00:00:00"),
    ListField("tags", LabelField("tag", count=50), sep=".", min_size=0, max_size=4),
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_same_records_whatever_the_partitioning(spark):
    one = generate_records(spark, FIELDS, 2000, seed=7, partitions=1)
    many = generate_records(spark, FIELDS, 2000, seed=7, partitions=13)
    assert _rows(one) == _rows(many)
    other_seed = generate_records(spark, FIELDS, 2000, seed=8, partitions=13)
    assert _rows(other_seed) != _rows(many)


def test_values_stay_in_their_ranges(spark):
    rows = generate_records(spark, FIELDS, 3000, seed=1).collect()
    assert len(rows) == 3000
    assert {r.qty for r in rows} == set(range(3, 9))
    assert {r.city for r in rows} == {f"city{k}" for k in range(12)}
    start, end = dt.datetime(2019, 6, 2), dt.datetime(2021, 6, 1)
    for r in rows:
        at = dt.datetime.strptime(r.at, "%d_%m_%Y_%H_%M")
        assert start <= at < end
        tags = r.tags.split(".") if r.tags else []
        assert 0 <= len(tags) < 4
        assert all(t.startswith("tag") and 0 <= int(t[3:]) < 50 for t in tags)
    assert {len(r.tags.split(".")) if r.tags else 0 for r in rows} == {0, 1, 2, 3}


def test_dependent_field_is_a_function_of_its_parent(spark):
    df = generate_records(spark, FIELDS, 3000, seed=3)
    per_city = df.groupBy("city").agg(F.countDistinct("region").alias("n")).collect()
    assert len(per_city) == 12 and all(r.n == 1 for r in per_city)


def test_lines_read_back_with_the_delimited_scan(spark, tmp_path):
    df = generate_records(spark, FIELDS[:4], 500, seed=5)
    lines = as_lines(df)
    assert all(r.value.endswith(" ") for r in lines.collect())
    lines.write.text(str(tmp_path / "lines"))
    back = scan_delimited(spark, str(tmp_path / "lines"),
                          "qty int, city string, region string, at string")
    assert _rows(back) == _rows(df)


SPECS = [
    TableSpec("category", "category_id", [LabelField("label", count=100)], max_size=40, min_size=20),
    TableSpec("product", "product_id",
              [LabelField("name", count=1000), IntegerField("price", low=1, high=500),
               ForeignKey("category_id", "category")], max_size=400, min_size=200),
    TableSpec("sale", "sale_id",
              [ForeignKey("product_id", "product"), MinuteField("sold_at", pattern="dd_MM_yy_HH_mm")],
              max_size=5000, min_size=3000),
]


def test_star_schema_sizes_ids_and_foreign_keys(spark):
    sizes = table_sizes(SPECS, seed=11)
    tables = generate_star_schema(spark, SPECS, seed=11, partitions=5)
    for spec in SPECS:
        n = sizes[spec.name]
        assert spec.min_size <= n < spec.max_size
        ids = [r[0] for r in tables[spec.name].select(spec.id_column).collect()]
        assert sorted(ids) == list(range(1, n + 1))
    orphans = (tables["sale"].join(tables["product"], "product_id", "left_anti").count()
               + tables["product"].join(tables["category"], "category_id", "left_anti").count())
    assert orphans == 0
    used = tables["sale"].select("product_id").distinct().count()
    assert used > sizes["product"] * 0.9


def test_star_schema_does_not_depend_on_partitioning(spark):
    a = generate_star_schema(spark, SPECS, seed=2, partitions=1)
    b = generate_star_schema(spark, SPECS, seed=2, partitions=9)
    for name in a:
        assert _rows(a[name]) == _rows(b[name])


def test_specs_that_cannot_be_generated_are_rejected(spark):
    with pytest.raises(ValueError, match="not declared before"):
        generate_records(spark, [LabelField("region", depends_on="city"), LabelField("city")], 10)
    with pytest.raises(ValueError, match="unknown table"):
        generate_star_schema(spark, [TableSpec("sale", "sale_id", [ForeignKey("shop_id", "shop")],
                                               max_size=10)])
    with pytest.raises(ValueError, match="empty"):
        generate_records(spark, [IntegerField("n", low=5, high=5)], 10)
