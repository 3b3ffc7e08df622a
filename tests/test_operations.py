"""Operations reports on small rows made up here, with repeats, NULLs and ids without a parent."""

from tiffin.plans import operations


def test_menu_item_revenue(spark):
    lines = spark.sql("""select * from values (1, 2, 10.50), (1, 2, 10.50), (1, null, -1.00), (2, 1, null), (9, 1, 5.00)
                         as t(fooditemid, quantity, totalprice)""")
    menu = spark.sql("""select * from values (1, 'Soup', null, 3), (1, 'Soup', null, 4), (1, 'Stew', 'Main', 3), (2, 'Tea', 'Drink', 1),
                        (3, 'Pie', 'Main', 1) as t(fooditemid, foodname, category, price)""")
    out = {(r[0], r[1], r[2]): (r[3], r[4], r[5] and float(r[5])) for r in operations.menu_item_revenue(lines, menu).collect()}
    assert out == {(1, "Soup", None): (3, 4, 20.0), (1, "Stew", "Main"): (3, 4, 20.0), (2, "Tea", "Drink"): (1, 1, None)}


def test_courier_utilisation(spark):
    partners = spark.sql("select * from values (1, 'Bike'), (1, 'Bike'), (1, null), (2, 'Car') as t(deliverypartnerid, vehicletype)")
    orders = spark.sql("""select * from values (1, 30, 'Delivered'), (1, null, 'Cancelled'), (1, 50, 'cancelled'), (7, null, 'Cancelled')
                          as t(deliverypartnerid, deliverytimeminutes, orderstatus)""")
    out = {tuple(r)[:2]: tuple(r)[2:] for r in operations.courier_utilisation(partners, orders).collect()}
    assert out == {(1, "Bike"): (3, 40.0, 1 / 3), (1, None): (3, 40.0, 1 / 3), (2, "Car"): (0, None, None), (7, None): (1, None, 1.0)}


def test_delivery_time_by_hour(spark):
    orders = spark.sql("""select * from values ('2024-01-01', '09:30:00', 20), ('01-01-2024', '09:59:59', null), ('01/01/2024', '09:00:00', 30),
                          ('2024-01-07', '23:00:00', null), ('2024-13-45', '09:00:00', 1), ('2024-01-01', '9:30:00', 1), (null, '09:00:00', 1)
                          as t(orderdate, ordertime, deliverytimeminutes)""")
    out = {tuple(r) for r in operations.delivery_time_by_hour(orders).collect()}
    assert out == {(1, 9, 3, 25.0), (7, 23, 1, None)}


def test_large_baskets_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(operations, "BASKET_ROWS_PER_TASK", 2)
    lines = spark.sql("select * from values (1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (2, 3), (3, 3), (null, 1) as t(orderid, fooditemid)")
    pairs = operations.frequently_bought_together(lines)
    assert "REPARTITION_BY_NUM" in pairs._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in pairs.collect()] == [(1, 2, 2, 2 / 3, (2 / 3) / ((2 / 3) * (2 / 3)))]
