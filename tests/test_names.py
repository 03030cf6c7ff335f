"""Joins of games with accounts: copies of the accounts are not broadcast."""

from __future__ import annotations

from pawnstorm.operators.names import match_names


def test_copies_of_accounts_are_not_broadcast(spark, capsys):
    games = spark.createDataFrame([("s1", "ann"), ("s2", "ann"), ("s3", "bob"), ("s4", None)], "Site string, White string")
    accounts = spark.range(1).selectExpr("'ann' AS username", "id AS white_id")
    joined = match_names(games, "White", accounts)
    assert {(r.Site, r.white_id) for r in joined.collect()} == {("s1", 0), ("s2", 0), ("s3", None), ("s4", None)}
    joined.explain()
    assert "Broadcast" not in capsys.readouterr().out
