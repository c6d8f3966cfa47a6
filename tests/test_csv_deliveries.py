"""CSV files arriving in a folder, in any order, with restarts in between."""

from __future__ import annotations

from pathlib import Path

import pytest

from cartflow.streaming.csv_deliveries import CsvDeliveries, follow_csv_deliveries

HEAD = "order_id,product_id,add_to_cart_order,reordered"
FILES = {
    "1/order_products__prior.csv": f"{HEAD}\n1,10,1,0\n1,11,2,0\n1,10,3,1\n9,10,1,0\n",
    "1/products.csv": 'product_id,product_name,aisle_id,department_id\r\n10,"a ""b"",\nc",1,1\r\n\r\n',
    "2/orders.csv": "user_id,order_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order\n5,1,prior,1,0,08,\n5,1,prior,2,0,09,1.5\n",
    "2/order_products__prior.csv": f"{HEAD}\n1,11,7,1\n",
    "2/order_products__train.csv": f"{HEAD}\n1,11,1,1\n",
    "3/order_products__prior.csv": f"{HEAD}\n1,10,9,9\n1,x,9,9\n",  # made up: fails as a whole
}
WANT = [
    (1, 10, "prior", 1, 3, 1, 5, 2, 0, 9, 1.5),
    (1, 11, "prior", 2, 7, 1, 5, 2, 0, 9, 1.5),
    (1, 11, "train", 2, 1, 1, 5, 2, 0, 9, 1.5),
    (9, 10, "prior", 1, 1, 0, None, None, None, None, None),
]


@pytest.mark.parametrize("order", [list(FILES), list(reversed(FILES))])
def test_files_land_once_in_any_order(spark, scratch, order):
    inbox = Path(scratch, "inbox")
    for names in (order[:3], order[3:], []):
        for name in names:
            path = inbox / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(FILES[name].encode())
        if not names:  # a file comes again under its delivery and name
            again = inbox / "again" / order[0]
            again.parent.mkdir(parents=True)
            again.write_bytes(FILES[order[0]].encode())
        rows = follow_csv_deliveries(spark, str(inbox), f"{scratch}/tables", None if names else 1)
    assert sorted(map(tuple, rows.collect())) == WANT
    deliveries = CsvDeliveries(spark, f"{scratch}/tables")
    status = {(r.drop_id, r.file_name): (r.status, r.rows) for r in deliveries.table("file_status").read().collect()}
    assert len(status) == 6 and status[3, "order_products__prior.csv"] == ("failed", None)
    assert deliveries.table("file_status").read().count() == 6
    assert [r.product_name for r in deliveries.table("raw_products").read().collect()] == ['a "b",\nc']
