"""The daily job loads each delivered file once and answers for its day."""

from __future__ import annotations

import datetime as dt
import os

from cambio.plans import daily_cycle

HEADERS = {
    "deposits": "id,event_timestamp,user_id,amount,currency,tx_status",
    "withdrawals": "id,event_timestamp,user_id,amount,interface,currency,tx_status",
    "events": "id,event_timestamp,user_id,event_name",
    "users": "user_id",
}


def deliver(landing: str, feed: str, name: str, *lines: str) -> None:
    os.makedirs(f"{landing}/{feed}", exist_ok=True)
    with open(f"{landing}/{feed}/{name}", "w") as file:
        file.write("\n".join([HEADERS[feed], *lines, ""]))


def test_each_file_counts_once_and_reports_are_replaced(spark, tmp_path):
    landing, ledger, output, checkpoint = (str(tmp_path / n) for n in ("landing", "ledger", "reports", "checkpoint"))

    spark.sql("CREATE DATABASE IF NOT EXISTS daily_ledger")

    def run(day: int) -> dict[str, list[str]]:
        written = daily_cycle.run_day(spark, landing, ledger, output, checkpoint, dt.date(2021, 7, day), "ann", database="daily_ledger")
        return {name: open(path).read().splitlines()[1:] for name, path in written.items()}

    # Accounts and amounts are made up for the test.
    deliver(landing, "deposits", "deposits_20210701.csv", "1,2021-07-01 08:00:00,ann,5.5,mxn,complete")
    deliver(landing, "deposits", "deposits_20210702.csv", "2,2021-07-02 08:00:00,bob,7,mxn,complete")
    deliver(landing, "deposits", "deposits.csv", "3,2021-07-01 08:00:00,eve,9,mxn,complete")
    deliver(landing, "events", "events_20210701.csv", "1,2021-07-01 07:00:00,ann,login")
    deliver(landing, "users", "users_20210701.csv", "ann", "bob", "eve")

    first = run(1)
    assert first["total_amount_one_currency_one_day.csv"] == ["5.500000000000000000"]
    assert sorted(first["users_with_no_deposits.csv"]) == ["bob", "eve"]
    assert first["user_last_login.csv"] == ["ann,2021-07-01 07:00:00"]
    assert run(1) == first

    deliver(landing, "deposits", "deposits_20210701_late.csv", "4,2021-07-01 09:00:00,eve,1,mxn,complete")
    assert run(1)["total_amount_one_currency_one_day.csv"] == ["6.500000000000000000"]

    second = run(2)
    assert second["total_amount_one_currency_one_day.csv"] == ["7.000000000000000000"]
    assert second["users_with_no_deposits.csv"] == []
    assert spark.newSession().table("daily_ledger.deposits").count() == 3


def test_most_frequent_login_takes_the_least_of_several(spark):
    events = spark.createDataFrame(
        [("b", "login"), ("a", "login"), ("c", "logout"), (None, "login"), (None, "login")], "user_id string, event_name string"
    )
    assert daily_cycle.most_frequent_login(events) == "a"
    assert daily_cycle.most_frequent_login(events.where("user_id = 'c'")) is None
