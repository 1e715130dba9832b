"""Small hand-made tables written as a data folder for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "user_info": pa.schema([("user_id", pa.int64()), ("lat", pa.float64()),
                            ("lng", pa.float64())]),
    "restaurant_info": pa.schema([("restaurant_id", pa.int64()), ("name", pa.string()),
                                  ("lat", pa.float64()), ("lng", pa.float64())]),
    "menu_info": pa.schema([("menu_id", pa.int64()), ("restaurant_id", pa.int64()),
                            ("name", pa.string()), ("price", pa.int32())]),
    "reviews": pa.schema([("_id", pa.int64()), ("user_id", pa.int64()),
                          ("restaurant_id", pa.int64()), ("menu_id", pa.int64()),
                          ("like_dislike", pa.int32()), ("content", pa.string()),
                          ("created_at", pa.timestamp("us", tz="UTC"))]),
    "user_comp": pa.schema([("user_id", pa.int64()), ("target_user_id", pa.int64()),
                            ("similarity", pa.float64())]),
    "user_predict": pa.schema([("user_id", pa.int64()), ("restaurant_id", pa.int64()),
                               ("predict", pa.float64())]),
}

BASE_TIME = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def write_folder(folder: str, users, restaurants, reviews, menus=(),
                 user_comp=(), user_predict=()) -> str:
    """Write the tables; ``reviews`` rows are (user, restaurant, menu, like)."""
    os.makedirs(folder, exist_ok=True)
    rows = {
        "user_info": [dict(user_id=u, lat=a, lng=b) for u, a, b in users],
        "restaurant_info": [dict(restaurant_id=r, name=f"place {r}", lat=a, lng=b)
                            for r, a, b in restaurants],
        "menu_info": [dict(menu_id=m, restaurant_id=r, name=f"dish {m}", price=p)
                      for m, r, p in menus],
        "reviews": [dict(_id=i + 1, user_id=u, restaurant_id=r, menu_id=m,
                         like_dislike=v, content=None,
                         created_at=BASE_TIME + dt.timedelta(hours=i))
                    for i, (u, r, m, v) in enumerate(reviews)],
        "user_comp": [dict(user_id=u, target_user_id=t, similarity=s)
                      for u, t, s in user_comp],
        "user_predict": [dict(user_id=u, restaurant_id=r, predict=p)
                         for u, r, p in user_predict],
    }
    for name, data in rows.items():
        table = pa.Table.from_pylist(data, schema=SCHEMAS[name])
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder
