"""A small billing month built in memory, with every odd case of the billing rules.

All names and numbers are made up. Feed ``group`` splits three ways (names starting
``Hom``, IDs starting ``05``, the rest); feed ``pair`` two ways (IDs starting ``5`` or ``9``;
the rest except names starting ``Hom``); ``globe`` is billed by region. The run date is
2024-03-04, so the period is 2024-02-29 and the prior month 2024-01-31.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import SparkSession

from leasetally.plans.month import BillingMonth, MonthPlan
from leasetally.sources.tables import SCHEMAS, BillingInputs

AS_OF = date(2024, 3, 4)
PERIOD = date(2024, 2, 29)
HEADER = ["Contract ID", "Contract Name", "Lease Status", "Region"]

EXPORTS = [
    (1, "in/group.xlsx", datetime(2024, 3, 1, 9), "Lease Count group.xlsx", HEADER),
    (2, "in/pair.xlsx", datetime(2024, 3, 1, 9), "Lease Count pair.xlsx", HEADER),
    (3, "in/globe.xlsx", datetime(2024, 3, 1, 9), "Lease Count globe.xlsx", HEADER),
    (4, "in/stray.xlsx", datetime(2024, 3, 1, 9), "Lease Count stray.xlsx", HEADER),
]
ROWS = [
    (1, 1, "01001", "Store A", "Open", None),
    (1, 2, "01002", "Store B", "Open", None),
    (1, 3, "01003", "Store C", None, None),
    (1, 4, "05001", "Store D", "Open", None),
    (1, 5, "05002", "Home E", "Open", None),
    (2, 1, "51001", "Store F", "Open", None),
    (2, 2, "11001", "Home G", "Open", None),
    (2, 3, "11002", "Store H", "Closed", None),
    (3, 1, "1", "Store I", "Open", "North America"),
    (3, 2, "2", "Store J", "Open", "United States"),
    (3, 3, "3", "Store K", "Open", "Europe"),
    (3, 4, "4", "Store L", "Open", "Europe"),
    (3, 5, "5", "Store M", "Open", None),
    (4, 1, "1", "Store N", "Open", None),
]
RULES = [
    (1, "group", "group_a", "contract_name", ["Hom"], None),
    (2, "group", "group_b", "contract_id", ["05"], None),
    (3, "group", "group_rest", None, None, []),
    (4, "pair", "pair_a", "contract_id", ["5", "9"], None),
    (5, "pair", "pair_rest", None, None, ["Hom"]),
]
REGIONAL = [("globe", ["North America", "United States"])]
NAMES = [
    (1, "group_rest", "Main Co"),
    (2, "group_a", "Home Co"),
    (3, "group_b", "B. Co, Inc"),
    (4, "pair_a", "Pair One"),
    (5, "pair_rest", "Pair Two"),
    (6, "globe", "Globe"),
]
ITEMS = [
    (1, "globe", "Abstract", "2.9"),
    (2, "walkin", "Fee", "-1"),
    (3, "globe", None, None),
]
PRICES = [
    (1, "Main Co_Open", "Leases", 10.0),
    (2, "Home Co_Open", "Leases", 10.125),
    (3, "B. Co, Inc_Open", "Leases", 8.0),
    (4, "Pair One_Open", "Leases", 5.0),
    (5, "Globe_Open - Domestic", "Leases", 10.0),
    (6, "Globe_Open - International - Europe", "Leases", 16.0),
    (7, "Globe_Abstract", "Abstracts", 100.0),
    (8, "walkin_Fee", "Fees", 50.0),
    (9, "Gone Co_Open", "Leases", 7.0),
]
PRIOR = date(2024, 1, 31)
HISTORY = [
    (1, PRIOR, "01/31/2024", "Main Co", "Open", "Main Co_Open", "Leases", 3.0, 9.0),
    (2, PRIOR, "01/31/2024", "Globe", "Open - Domestic", "Globe_Open - Domestic", "Leases", 2.0, 10.0),
    (3, PRIOR, "01/31/2024", "Gone Co", "Open", "Gone Co_Open", "Leases", 4.0, 7.0),
    (4, PRIOR, "01/31/2024", "Pair One", "Open", "Pair One_Open", "Leases", 0.0, 5.0),
    (5, PRIOR, None, None, None, None, None, 9.0, None),
]


def _history_rows():
    out = []
    for row_no, period, day, customer, lx_type, code, desc, quantity, price in HISTORY:
        total = None if price is None else quantity * price
        out.append(
            (row_no, period, day, customer, lx_type, code, desc, quantity, price, total)
            + (0.0, 0.0, 0.0, quantity, price, total)
        )
    return out


def example_inputs(spark: SparkSession) -> BillingInputs:
    def frame(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    return BillingInputs(
        exports=frame("lease_exports", EXPORTS),
        rows=frame("lease_rows", ROWS),
        names=frame("customer_names", NAMES),
        items=frame("additional_items", ITEMS),
        prices=frame("price_matrix", PRICES),
        history=frame("analysis_history", _history_rows()),
        rules=frame("routing_rules", RULES),
        regional=frame("regional_clients", REGIONAL),
    )


def example_plan(spark: SparkSession) -> MonthPlan:
    return MonthPlan(example_inputs(spark), BillingMonth(AS_OF))
