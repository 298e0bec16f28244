"""Made-up purchases and the repurchase models over them in plain pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from farebox.plans.features import CUSTOMER_COVARIATES, ROUTE_COVARIATES


def purchases(n=900):
    """Made-up purchases of 80 customers over two years, some without an amount or a city."""
    draw = np.random.default_rng(4)
    rows = []
    for k in range(n):
        when = pd.Timestamp("2023-01-01") + pd.Timedelta(minutes=int(draw.integers(0, 731 * 1440)))
        rows.append(
            {
                "purchase_id": f"{k:04d}", "email": f"c{int(draw.integers(0, 80)) ** 2 // 80}@x", "purchase_date": str(when.date()), "purchase_time": when.strftime("%H:%M"),
                "amount": None if k % 29 == 0 else f"{draw.integers(20, 300)}.5", "tickets": str(draw.integers(1, 4)), "gender": "MF"[k % 2], "tier_name": ["Novo", "VIP"][k % 3 == 0],
                "out_origin_city": None if k % 31 == 0 else "XY"[int(draw.integers(0, 2))], "out_dest_city": "YZ"[int(draw.integers(0, 2))],
            }
        )
    return rows


def plain_frame(rows, end, by_route=False):
    """The model's rows before ``end``, with open spells up to it, in plain pandas."""
    df = pd.DataFrame(rows)
    df["ts"] = pd.to_datetime(df["purchase_date"] + " " + df["purchase_time"])
    df = df[df["ts"] < end].sort_values(["email", "ts", "purchase_id"])
    df["amount"], df["tickets"] = df["amount"].astype(float), df["tickets"].astype(float)
    people = df.groupby("email")
    route = ["out_origin_city", "out_dest_city"]
    following = df.groupby(["email", *route])["ts"].shift(-1) if by_route else people["ts"].shift(-1)
    df["observed"] = following.notna().astype(int)
    df["duration"] = (following.fillna(pd.Timestamp(end)) - df["ts"]).dt.days
    df["days_since_prev"], df["prior_purchases"] = (df["ts"] - people["ts"].shift()).dt.days, people.cumcount()
    total = people["amount"].transform(lambda a: a.fillna(0).cumsum() - a.fillna(0))
    df["prior_mean_amount"] = total / people["amount"].transform(lambda a: a.notna().cumsum() - a.notna()).replace(0, np.nan)
    df["prior_sum_ratio"] = (total / df["prior_purchases"]).where(people["amount"].shift().notna())
    at = df["ts"].dt
    df["year"], df["month"], df["day"], df["weekday"], df["iso_week"] = at.year, at.month, at.day, at.weekday, at.isocalendar().week.astype(int)
    df["weekend"] = (df["weekday"] >= 5).astype(int)
    for name, city in (("origin", route[0]), ("dest", route[1])):
        df[f"{name}_freq"] = df[city].map(df[city].value_counts() / len(df)).fillna(0)
        df[f"{name}_mean"] = df[city].map(df.groupby(city)["amount"].mean()).fillna(0)
    return df.dropna(subset=[*(ROUTE_COVARIATES if by_route else CUSTOMER_COVARIATES), *(route if by_route else [])])
