"""Builders of small source tables for tests."""

import datetime as dt

from offerlens.sources import schemas

START = dt.datetime(2026, 3, 2)


def transcript(spark, rows):
    """rows: (person, event, time, offer, amount) with offer/amount None when absent."""
    out = []
    for i, (person, event, time, offer, amount) in enumerate(rows):
        value = {}
        if offer is not None:
            value["offer_id" if event == "offer completed" else "offer id"] = offer
        if amount is not None:
            value["amount"] = str(amount)
        ingested = START + dt.timedelta(hours=(time or 0), seconds=i)
        out.append((person, event, time, value, ingested))
    return spark.createDataFrame(out, schemas.TRANSCRIPT)


def write_tables(spark, folder, transcript_df=None, portfolio=None, profiles=None):
    if transcript_df is not None:
        transcript_df.write.parquet(f"{folder}/transcript.parquet")
    if portfolio is not None:
        spark.createDataFrame(portfolio, schemas.PORTFOLIO).write.parquet(f"{folder}/portfolio.parquet")
    if profiles is not None:
        spark.createDataFrame(profiles, schemas.PROFILES).write.parquet(f"{folder}/profiles.parquet")
