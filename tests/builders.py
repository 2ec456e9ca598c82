"""Small record tables built in tests."""

from __future__ import annotations

from pyspark.sql import types as T

from tenderlens.schemas import BID_FIELDS, RECORD_TYPE, RESULT_FIELDS, EVALUATION_FIELDS

RECORDS_SCHEMA = T.StructType([T.StructField("rec_seq", T.LongType())] + list(RECORD_TYPE.fields))


def bid(bid_id, **fields):
    out = {f: "" for f in BID_FIELDS}
    out.update(bid_id=bid_id, **fields)
    return out


def result(winner_name, winner_price, **fields):
    out = {"bid_id": "", "winner_name": winner_name, "winner_price": winner_price,
           "num_bidders": 0, "total_participants": 0, "result_date": ""}
    out.update(fields)
    return out


def quote(vendor_name, vendor_price, rank="", status="Qualified", **fields):
    out = {"bid_id": "", "vendor_name": vendor_name, "vendor_rank": rank, "vendor_price": vendor_price,
           "status_flag": status, "remarks": ""}
    out.update(fields)
    return out


def records(spark, rows):
    """rows: (rec_seq, bid dict or None, result dict or None, list of quotes or None)."""
    data = []
    for rec_seq, b, r, evs in rows:
        data.append((
            rec_seq,
            None if b is None else tuple(b[f] for f in BID_FIELDS),
            None if r is None else tuple(r[f] for f in RESULT_FIELDS),
            None if evs is None else [tuple(e[f] for f in EVALUATION_FIELDS) for e in evs],
        ))
    return spark.createDataFrame(data, RECORDS_SCHEMA)
