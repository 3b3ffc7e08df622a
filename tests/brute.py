"""Small pandas versions of cleaning rules, written from their definitions,
used as brute-force checks of the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pandas as pd

from tiffin.sources.tables import table_path

NUM = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def load(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(root, name))


def title(s):
    if s is None:
        return None
    out, prev = [], False
    for ch in s:
        if ch.isalpha():
            out.append(ch.lower() if prev else ch.upper())
            prev = True
        else:
            out.append(ch)
            prev = False
    return "".join(out)


def strip(s):
    return None if s is None else s.strip()


def to_num(s):
    if s is None:
        return np.nan
    t = s.strip()
    return float(t) if NUM.match(t) else np.nan


def day(s):
    if s is None:
        return None
    for pat, fmt in ((r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d"), (r"^\d{2}-\d{2}-\d{4}$", "%d-%m-%Y"), (r"^\d{2}/\d{2}/\d{4}$", "%d/%m/%Y")):
        if re.match(pat, s):
            try:
                return dt.datetime.strptime(s, fmt).date()
            except ValueError:
                return None
    return None


def _none(df: pd.DataFrame) -> pd.DataFrame:
    return df.astype(object).where(pd.notna(df), None)


def customers(root: str, keep_flag: bool = False) -> pd.DataFrame:
    df = load(root, "customers").astype(object)
    df = df.where(pd.notna(df), None)
    df["age"] = df["age"].map(to_num).astype(float)
    med = df[df["city"].notna()].groupby("city")["age"].median()
    df["age"] = df["age"].fillna(df["city"].map(med))
    df["age"] = df["age"].fillna(df["age"].median())
    df["_filled"] = df["email"].isna()
    df["email"] = df["email"].map(lambda e: "not_provided" if e is None else e)
    df["phone"] = df["phone"].map(lambda p: None if p is None else re.sub(r"\D", "", p))
    df = df[df["phone"].map(lambda p: p is not None and len(p) >= 10)]
    df["city"] = df["city"].map(lambda c: None if c is None else {"Bangalore": "Bengaluru"}.get(title(c.strip()), title(c.strip())))
    df = df.drop_duplicates("customerid", keep="first")
    df = df.drop(columns=["_filled"]) if not keep_flag else df
    for c in df.columns:
        if c != "age" and df[c].map(lambda v: isinstance(v, str)).any():
            df[c] = df[c].map(lambda v: v.strip() if isinstance(v, str) else v)
    return _none(df)


def customers_emails_filled(root: str) -> int:
    return int(customers(root, keep_flag=True)["_filled"].sum())


def restaurants(root: str) -> pd.DataFrame:
    df = _none(load(root, "restaurants")).drop_duplicates("restaurantid", keep="first")
    df["rating"] = df["rating"].map(lambda r: None if r is None else float(r)).astype(float)
    means = df[df["cuisine"].notna()].groupby("cuisine")["rating"].mean()
    df["rating"] = df["rating"].fillna(df["cuisine"].map(means)).fillna(3.5)
    df["cuisine"] = df["cuisine"].map(lambda c: None if c is None else title(c.strip()))
    df["city"] = df["city"].map(lambda c: None if c is None else {"Bangalore": "Bengaluru"}.get(title(c.strip()), title(c.strip())))
    for c in ("restaurantname", "area", "openingtime", "closingtime", "ownername", "restauranttype"):
        df[c] = df[c].map(strip)
    return _none(df)


def orders(root: str) -> pd.DataFrame:
    df = _none(load(root, "food_orders")).drop_duplicates("orderid", keep="first")
    df["orderdate"] = df["orderdate"].map(day)
    df = df[df["foodcost"].map(lambda v: v is not None and v > 0)]
    df = df[df["deliverytimeminutes"].map(lambda v: v is not None and 1 <= v <= 180)]
    return df


def menu(root: str) -> pd.DataFrame:
    df = _none(load(root, "menu")).drop_duplicates("fooditemid", keep="first")
    df = df[df["price"].map(lambda v: v is not None and v > 0)]
    df["availability"] = df["availability"].map(lambda v: "Yes" if v is None else v)
    for c in ("foodname", "category", "availability"):
        df[c] = df[c].map(strip)
    return df


def delivery_partners(root: str) -> pd.DataFrame:
    df = _none(load(root, "delivery_partners")).drop_duplicates("deliverypartnerid", keep="first")
    df = df[df["age"].map(lambda v: v is not None and 16 <= v <= 70)]
    df["rating"] = df["rating"].map(lambda r: 3.5 if r is None else float(r))
    return df


def customer_feedback(root: str) -> pd.DataFrame:
    df = _none(load(root, "customer_feedback")).drop_duplicates("feedbackid", keep="first")
    for c in ("customerrating", "deliveryrating", "foodrating"):
        df[c] = df[c].map(lambda v: 3 if v is None else int(min(max(v, 1), 5)))
    df["sentiment"] = df["sentiment"].map(
        lambda s: title(s.strip()) if s is not None and title(s.strip()) in ("Positive", "Negative", "Neutral") else "Neutral"
    )
    return df


def payments(root: str) -> pd.DataFrame:
    df = _none(load(root, "payments")).drop_duplicates("paymentid", keep="first")
    df["paymentdate"] = df["paymentdate"].map(day)
    df["paymentstatus"] = df["paymentstatus"].map(
        lambda s: title(s.strip()) if s is not None and title(s.strip()) in ("Success", "Failed", "Pending") else "Success"
    )
    return df
