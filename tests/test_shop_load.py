"""The shop load against SQL, and rows that its keys turn away."""

from decimal import Decimal

import pytest

from tests.oracle import assert_same, duck
from wattwise.plans.shop_load import ORDER_ITEMS_SQL, SCHEMAS, load_shop, run_shop_schema_load
from wattwise.sources.tables import read_table


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(run_shop_schema_load(spark, path), duck(path), ORDER_ITEMS_SQL)


@pytest.fixture
def shop(spark, tmp_path):
    customers = spark.createDataFrame([(1, " Ann ", "x" * 60, "", None), (1, " Ann ", "x" * 60, "", None), (None, "No", "Key", "n@k", None)],
                                      "customer_id long, first_name string, last_name string, email string, join_date date")
    products = spark.createDataFrame([(7, "Lamp", "Light", Decimal("9.995"))], "product_id long, name string, category string, list_price decimal(19,4)")
    orders = spark.createDataFrame([(10, 1, "North", 5), (11, None, None, 5), (12, 2, "South", 5), (13, 1, "North", 10**9)],
                                   "order_id long, customer_id long, territory string, due long").selectExpr("*", "DATE'2024-01-01' AS order_date", "cast(due AS decimal(19,4)) AS total_due")
    line = lambda key, order, product, price: (key, order, product, 2, price)
    lines = spark.createDataFrame([line(100, 10, 7, "1.005"), line(100, 10, 7, "1.005"), line(101, 12, 7, "1"), line(102, 10, 8, "1"), line(103, 11, 7, None), line(104, 99, 8, "1"),
                                   line(105, 13, None, "99999999.995"), line(None, 10, 7, "1"), line(None, 10, 7, "2")],
                                  "detail_id long, order_id long, product_id long, order_qty int, price string").selectExpr("*", "cast(price AS decimal(19,4)) AS unit_price")
    return load_shop(customers, products, orders, lines, str(tmp_path))


def test_five_tables_with_keys(spark, shop):
    for name, ddl in SCHEMAS.items():
        assert shop[name].schema == spark.createDataFrame([], ddl).schema
    assert [tuple(r) for r in shop["customers"].collect()] == [(1, " Ann ", "x" * 50, None, None, None, None)]
    assert [tuple(r)[:4] for r in shop["products"].collect()] == [(7, "Lamp", "Light", Decimal("10.00"))]
    assert {tuple(r)[:2] for r in shop["stores"].collect()} == {(1, "North"), (2, "South")}
    assert {(r.order_id, r.customer_id, r.store_id, r.total_amount) for r in shop["orders"].collect()} == {(10, 1, 1, 5), (11, None, None, 5), (13, 1, 1, None)}
    assert {(r.order_item_id, r.unit_price) for r in shop["order_items"].collect()} == {(100, Decimal("1.01")), (103, None)}


def test_rejects_name_their_reason(shop):
    assert [r.reason for r in shop["rejected_customers"].collect()] == ["no customer_id"]
    assert [(r.order_id, r.reason) for r in shop["rejected_orders"].collect()] == [(12, "unknown customer_id")]
    assert sorted((r.order_item_id or 0, r.reason) for r in shop["rejected_order_items"].collect()) == [
        (0, "no order_item_id"), (0, "no order_item_id"), (101, "order_id not loaded"), (102, "unknown product_id"),
        (104, "order_id not loaded; unknown product_id"), (105, "unit_price too large")]


def test_every_line_is_in_one_place(spark, root, tmp_path):
    tables = [read_table(spark, root, name) for name in ("energy_customers", "products", "shop_orders", "order_details")]
    done = load_shop(*tables, str(tmp_path))
    keys = [r[0] for name in ("order_items", "rejected_order_items") for r in done[name].select("order_item_id").collect()]
    assert sorted(keys) == sorted(r[0] for r in tables[3].select("detail_id").distinct().collect()) and done["rejected_order_items"].count()
