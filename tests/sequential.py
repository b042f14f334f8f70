"""Plain-Python models of the command jobs: apply the commands one at a time
in seq order to in-memory copies of the tables.  The tests compare the Spark
jobs with these on small tables."""

from __future__ import annotations

import math
import os
import re
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq


def load(folder: str, name: str) -> list[dict]:
    df = pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
    rows = df.astype(object).where(df.notna(), None).to_dict("records")
    return rows


def cmds(folder: str, *actions: str) -> list[dict]:
    seen, out = set(), []
    for r in sorted(load(folder, "user_actions"), key=lambda r: r["seq"]):
        if r["action"] in actions and r["seq"] not in seen:
            seen.add(r["seq"])
            out.append(r)
    return out


def _nn(v):
    return v is not None and not (isinstance(v, float) and math.isnan(v))


def user_cart(folder):
    carts = {}
    for c in load(folder, "carts"):
        if _nn(c["user_id"]):
            carts[c["user_id"]] = min(carts.get(c["user_id"], c["cart_id"]), c["cart_id"])
    return carts


def offers(folder):
    best = {}
    for i in load(folder, "inventory"):
        k = (i["seller_id"], i["product_id"])
        if k not in best or i["inventory_id"] < best[k]["inventory_id"]:
            best[k] = i
    return best


def apply_wallet(folder):
    bal = {}
    for a in load(folder, "accounts"):
        bal[a["user_id"]] = Decimal(a["current_balance"]) if a["current_balance"] is not None else Decimal(0)
    out = {}
    for c in cmds(folder, "topup", "withdraw"):
        u, amt = c["user_id"], c["amount"]
        if u not in bal:
            out[c["seq"]] = (False, "no_account", None)
        elif amt is None or Decimal(amt) < Decimal("0.01"):
            out[c["seq"]] = (False, "bad_amount", bal[u])
        elif c["action"] == "withdraw" and Decimal(amt) > bal[u]:
            out[c["seq"]] = (False, "insufficient_funds", bal[u])
        else:
            bal[u] += Decimal(amt) if c["action"] == "topup" else -Decimal(amt)
            out[c["seq"]] = (True, None, bal[u])
    return out


def apply_votes(folder):
    authors = {r["review_id"]: r["user_id"] for r in load(folder, "reviews")}
    latest: dict = {}
    for v in load(folder, "review_votes"):
        if v["vote_type"] not in (1, -1):
            continue
        k = (v["user_id"], v["review_id"])
        t = v["voted_at"]
        rank = (t is not None, t if t is not None else 0, v["vote_type"])
        if k not in latest or rank > latest[k][0]:
            latest[k] = (rank, v["vote_type"])
    state = {k: x[1] for k, x in latest.items()}
    out = {}
    for c in cmds(folder, "vote"):
        v, r = c["vote_type"], c["review_id"]
        now = state.get((c["user_id"], r))
        if v not in (1, -1):
            out[c["seq"]] = (False, "bad_vote", now)
        elif r not in authors:
            out[c["seq"]] = (False, "no_review", now)
        elif authors[r] == c["user_id"]:
            out[c["seq"]] = (False, "own_review", now)
        else:
            k = (c["user_id"], r)
            cur = state.get(k)
            state[k] = None if cur == v else v
            out[c["seq"]] = (True, None, state[k])
    return out


EMAIL = re.compile(r"^[^@\s]+@[^@\s.]+(\.[^@\s.]+)+$")


def _blank(v):
    return v is None or v.strip() == ""


def register_accounts(folder):
    held = {a["email"] for a in load(folder, "accounts") if a["email"] is not None}
    out = {}
    for c in cmds(folder, "register"):
        if any(_blank(c[f]) for f in ("email", "first_name", "last_name", "address")):
            out[c["seq"]] = (False, "missing_field")
        elif not EMAIL.match(c["email"]):
            out[c["seq"]] = (False, "bad_email")
        elif c["email"] in held:
            out[c["seq"]] = (False, "email_taken")
        else:
            held.add(c["email"])
            out[c["seq"]] = (True, None)
    return out


def update_profiles(folder):
    email = {a["user_id"]: a["email"] for a in load(folder, "accounts")}
    out = {}
    for c in cmds(folder, "update_profile"):
        u = c["user_id"]
        if u not in email:
            out[c["seq"]] = (False, "no_account")
        elif any(_blank(c[f]) for f in ("email", "first_name", "last_name", "address")):
            out[c["seq"]] = (False, "missing_field")
        elif any(e == c["email"] for v, e in email.items() if v != u):
            out[c["seq"]] = (False, "email_taken")
        else:
            email[u] = c["email"]
            out[c["seq"]] = (True, None)
    return out


def upsert_categories(folder):
    names = {c["category_id"]: c["category_name"] for c in load(folder, "categories")}
    nxt = -1
    out = {}
    for c in cmds(folder, "upsert_category"):
        cid, name = c["category_id"], c["name"]
        if _blank(name):
            out[c["seq"]] = (False, "missing_name")
        elif cid is not None and cid not in names:
            out[c["seq"]] = (False, "not_found")
        elif any(n == name for k, n in names.items() if k != cid):
            out[c["seq"]] = (False, "name_taken")
        else:
            if cid is None:
                cid, nxt = nxt, nxt - 1
            names[cid] = name
            out[c["seq"]] = (True, None)
    return out


def add_listings(folder):
    sellers = {a["user_id"] for a in load(folder, "accounts") if a["is_seller"]}
    products = {p["product_id"] for p in load(folder, "products")}
    listed = {(i["seller_id"], i["product_id"]) for i in load(folder, "inventory")}
    out = {}
    for c in cmds(folder, "add_listing"):
        k = (c["user_id"], c["product_id"])
        if c["user_id"] not in sellers:
            r = "not_seller"
        elif c["product_id"] not in products:
            r = "no_product"
        elif k in listed:
            r = "already_listed"
        elif c["quantity"] is None or c["quantity"] <= 0:
            r = "bad_quantity"
        elif c["price"] is None or c["price"] <= 0:
            r = "bad_price"
        else:
            r = None
            listed.add(k)
        out[c["seq"]] = (r is None, r)
    return out


def fulfill_items(folder):
    items = [dict(r) for r in load(folder, "order_items")]
    headers = {o["order_id"]: o["order_status"] for o in load(folder, "shop_orders")}
    out = {}
    for c in cmds(folder, "fulfill_item"):
        key = (c["order_id"], c["product_id"], c["seller_id"])
        rows = [r for r in items if (r["order_id"], r["product_id"], r["seller_id"]) == key]
        if not rows or c["seller_id"] != c["user_id"]:
            res = (False, "not_found")
        elif not any(r["status"] == "Unfulfilled" for r in rows):
            res = (False, "already_fulfilled")
        else:
            for r in rows:
                if r["status"] == "Unfulfilled":
                    r["status"] = "Fulfilled"
            if c["order_id"] in headers and not any(
                r["status"] == "Unfulfilled" for r in items if r["order_id"] == c["order_id"]
            ):
                headers[c["order_id"]] = "Fulfilled"
            res = (True, None)
        out[c["seq"]] = res + (headers.get(c["order_id"]),)
    return out


def unique_names(names: list[tuple[int, str | None]]) -> dict[int, str | None]:
    taken, out = set(), {}
    for pid, name in sorted(names):
        if name is None:
            out[pid] = None
            continue
        final, n = name, 1
        while final in taken:
            final = f"{name} #{n}"
            n += 1
        taken.add(final)
        out[pid] = final
    return out


def checkout_batch(folder):
    carts = user_cart(folder)
    offer = offers(folder)
    stock = {o["inventory_id"]: o["quantity"] for o in offer.values()}
    bal = {a["user_id"]: Decimal(a["current_balance"]) if a["current_balance"] is not None else Decimal(0)
           for a in load(folder, "accounts")}
    items = load(folder, "cart_items")
    cleared = set()
    out = {}
    for c in cmds(folder, "checkout"):
        u = c["user_id"]
        if u not in carts:
            out[c["seq"]] = ("no_cart", None, 0)
            continue
        lines = []
        if u not in cleared:
            for r in items:
                if r["cart_id"] == carts[u] and r["status"] == "in_cart" and r["quantity"] is not None \
                        and r["quantity"] >= 1 and (r["seller_id"], r["product_id"]) in offer:
                    lines.append((r, offer[(r["seller_id"], r["product_id"])]))
        if not lines:
            out[c["seq"]] = ("empty_cart", Decimal(0), 0)
            continue
        total = sum(Decimal(r["quantity"]) * Decimal(o["unit_price"]) for r, o in lines)
        if any(r["quantity"] > stock[o["inventory_id"]] for r, o in lines):
            out[c["seq"]] = ("insufficient_stock", total, 0)
            continue
        if bal.get(u, Decimal(0)) < total:
            out[c["seq"]] = ("insufficient_funds", total, 0)
            continue
        sellers = set()
        for r, o in lines:
            stock[o["inventory_id"]] -= r["quantity"]
            amount = Decimal(r["quantity"]) * Decimal(o["unit_price"])
            bal[r["seller_id"]] = bal.get(r["seller_id"], Decimal(0)) + amount
            sellers.add(r["seller_id"])
        bal[u] = bal.get(u, Decimal(0)) - total
        cleared.add(u)
        out[c["seq"]] = ("ok", total, len(sellers))
    return out


def _lines(folder):
    lines: dict = {}
    for r in load(folder, "cart_items"):
        lines.setdefault((r["cart_id"], r["product_id"], r["seller_id"]), []).append(dict(r))
    return lines


def move_cart_items(folder):
    carts, offer, lines = user_cart(folder), offers(folder), _lines(folder)
    out = {}
    for c in cmds(folder, "save_for_later", "move_to_cart"):
        key = (carts.get(c["user_id"]), c["product_id"], c["seller_id"])
        rows = lines.get(key, [])
        o = offer.get((c["seller_id"], c["product_id"]))
        if not rows:
            out[c["seq"]] = (False, "no_line", None)
        elif c["action"] == "move_to_cart" and (o is None or o["quantity"] <= 0):
            out[c["seq"]] = (False, "out_of_stock", None)
        else:
            status = "in_cart" if c["action"] == "move_to_cart" else "saved_for_later"
            for r in rows:
                r["status"] = status
            out[c["seq"]] = (True, None, status)
    return out


def remove_cart_items(folder):
    carts, lines = user_cart(folder), _lines(folder)
    out = {}
    for c in cmds(folder, "remove_from_cart"):
        key = (carts.get(c["user_id"]), c["product_id"], c["seller_id"])
        rows = lines.pop(key, [])
        out[c["seq"]] = (True, None, len(rows)) if rows else (False, "no_line", 0)
    return out


def promote_sellers(folder):
    flags = {}
    for a in load(folder, "accounts"):
        flags[a["user_id"]] = bool(a["is_seller"]) or flags.get(a["user_id"], False)
    out = {}
    for c in cmds(folder, "become_seller"):
        u = c["user_id"]
        if u not in flags:
            out[c["seq"]] = (False, "no_account", False)
        else:
            out[c["seq"]] = (True, None, not flags[u])
            flags[u] = True
    return out


def update_listings(folder):
    inv = {i["inventory_id"]: dict(i) for i in load(folder, "inventory")}
    out = {}
    for c in cmds(folder, "update_listing"):
        row = inv.get(c["inventory_id"])
        if row is None or row["seller_id"] != c["user_id"]:
            out[c["seq"]] = (False, "not_found", None, None)
        elif c["quantity"] is not None and c["quantity"] < 0:
            out[c["seq"]] = (False, "bad_quantity", None, None)
        elif c["price"] is not None and c["price"] <= 0:
            out[c["seq"]] = (False, "bad_price", None, None)
        else:
            if c["quantity"] is not None:
                row["quantity"] = c["quantity"]
            if c["price"] is not None:
                row["unit_price"] = c["price"]
            out[c["seq"]] = (True, None, row["quantity"], row["unit_price"])
    return out


def delete_listings(folder):
    inv = {i["inventory_id"]: i for i in load(folder, "inventory")}
    out = {}
    for c in cmds(folder, "delete_listing"):
        row = inv.get(c["inventory_id"])
        if row is None or row["seller_id"] != c["user_id"]:
            out[c["seq"]] = (False, "not_found")
        else:
            del inv[c["inventory_id"]]
            out[c["seq"]] = (True, None)
    return out


def create_products(folder):
    sellers = {a["user_id"] for a in load(folder, "accounts") if a["is_seller"]}
    cats = {c["category_id"] for c in load(folder, "categories")}
    out = {}
    for c in cmds(folder, "create_product"):
        if c["user_id"] not in sellers:
            r = "not_seller"
        elif _blank(c["name"]) or _blank(c["text"]):
            r = "missing_text"
        elif c["category_id"] not in cats:
            r = "no_category"
        elif c["quantity"] is None or c["quantity"] < 0:
            r = "bad_quantity"
        elif c["price"] is None or c["price"] <= 0:
            r = "bad_price"
        else:
            r = None
        out[c["seq"]] = (r is None, r)
    return out


def update_products(folder):
    owners = {p["product_id"]: p["owner_id"] for p in load(folder, "products")}
    cats = {c["category_id"] for c in load(folder, "categories")}
    out = {}
    for c in cmds(folder, "update_product"):
        if c["product_id"] not in owners or owners[c["product_id"]] != c["user_id"]:
            out[c["seq"]] = (False, "not_found")
        elif c["category_id"] is not None and c["category_id"] not in cats:
            out[c["seq"]] = (False, "no_category")
        else:
            out[c["seq"]] = (True, None)
    return out


def delete_products(folder):
    owners = {p["product_id"]: p["owner_id"] for p in load(folder, "products")}
    ordered = {i["product_id"] for i in load(folder, "order_items")}
    out = {}
    for c in cmds(folder, "delete_product"):
        pid = c["product_id"]
        if pid not in owners or owners[pid] != c["user_id"]:
            out[c["seq"]] = (False, "not_found")
        elif pid in ordered:
            out[c["seq"]] = (False, "ordered")
        else:
            del owners[pid]
            out[c["seq"]] = (True, None)
    return out


def delete_categories(folder):
    cats = {c["category_id"] for c in load(folder, "categories")}
    used = {p["category_id"] for p in load(folder, "products")}
    out = {}
    for c in cmds(folder, "delete_category"):
        cid = c["category_id"]
        if cid not in cats:
            out[c["seq"]] = (False, "not_found")
        elif cid in used:
            out[c["seq"]] = (False, "in_use")
        else:
            cats.discard(cid)
            out[c["seq"]] = (True, None)
    return out


def add_reviews(folder):
    products = {p["product_id"] for p in load(folder, "products")}
    users = {a["user_id"] for a in load(folder, "accounts")}
    reviewed = set()
    for r in load(folder, "reviews"):
        if r["product_id"] is not None:
            reviewed.add((r["user_id"], "product", r["product_id"]))
        if r["seller_id"] is not None:
            reviewed.add((r["user_id"], "seller", r["seller_id"]))
    buyers = {o["order_id"]: o["buyer_id"] for o in load(folder, "shop_orders")}
    bought = {(buyers[i["order_id"]], i["seller_id"]) for i in load(folder, "order_items")
              if i["status"] == "Fulfilled" and i["order_id"] in buyers}
    out = {}
    for c in cmds(folder, "add_review"):
        p, s = c["product_id"], c["seller_id"]
        kind, target = ("product", p) if p is not None else ("seller", s)
        if (p is None) == (s is None):
            r = "bad_target"
        elif c["rating"] is None or not 1 <= c["rating"] <= 5:
            r = "bad_rating"
        elif c["text"] is None:
            r = "missing_comment"
        elif (kind == "product" and p not in products) or (kind == "seller" and s not in users):
            r = "no_target"
        elif (c["user_id"], kind, target) in reviewed:
            r = "already_reviewed"
        elif kind == "seller" and (c["user_id"], s) not in bought:
            r = "not_purchased"
        else:
            r = None
            reviewed.add((c["user_id"], kind, target))
        out[c["seq"]] = (r is None, r)
    return out


def update_reviews(folder):
    rows = {r["review_id"]: dict(r) for r in load(folder, "reviews")}
    out = {}
    for c in cmds(folder, "update_review"):
        row = rows.get(c["review_id"])
        if row is None or row["user_id"] != c["user_id"]:
            out[c["seq"]] = (False, "not_found", None)
        elif c["rating"] is not None and not 1 <= c["rating"] <= 5:
            out[c["seq"]] = (False, "bad_rating", None)
        else:
            if c["rating"] is not None:
                row["rating"] = c["rating"]
            out[c["seq"]] = (True, None, row["rating"])
    return out


def delete_reviews(folder):
    rows = {r["review_id"]: r for r in load(folder, "reviews")}
    votes: dict = {}
    for v in load(folder, "review_votes"):
        votes[v["review_id"]] = votes.get(v["review_id"], 0) + 1
    out = {}
    for c in cmds(folder, "delete_review"):
        row = rows.get(c["review_id"])
        if row is None or row["user_id"] != c["user_id"]:
            out[c["seq"]] = (False, "not_found", 0)
        else:
            del rows[c["review_id"]]
            out[c["seq"]] = (True, None, votes.pop(c["review_id"], 0))
    return out


def account_emails(folder):
    """Registrations and profile updates against one set of accounts."""
    email = {a["user_id"]: a["email"] for a in load(folder, "accounts")}
    nxt = -1
    out = {}
    for c in cmds(folder, "register", "update_profile"):
        fields = any(_blank(c[f]) for f in ("email", "first_name", "last_name", "address"))
        if c["action"] == "register":
            if fields:
                r = "missing_field"
            elif not EMAIL.match(c["email"]):
                r = "bad_email"
            elif c["email"] in email.values():
                r = "email_taken"
            else:
                r = None
                email[nxt] = c["email"]
                nxt -= 1
        else:
            u = c["user_id"]
            if u not in email:
                r = "no_account"
            elif fields:
                r = "missing_field"
            elif any(e == c["email"] for v, e in email.items() if v != u):
                r = "email_taken"
            else:
                r = None
                email[u] = c["email"]
        out[c["seq"]] = (r is None, r)
    return out


def review_commands(folder, with_fulfilment: bool = False):
    """New reviews, edits, deletions and votes against one review table;
    with ``with_fulfilment``, fulfilment commands interleave and make
    purchases count from their seq on."""
    rows = {r["review_id"]: dict(r) for r in load(folder, "reviews")}
    products = {p["product_id"] for p in load(folder, "products")}
    users = {a["user_id"] for a in load(folder, "accounts")}
    buyers = {o["order_id"]: o["buyer_id"] for o in load(folder, "shop_orders")}
    bought = {(buyers[i["order_id"]], i["seller_id"]) for i in load(folder, "order_items")
              if i["status"] == "Fulfilled" and i["order_id"] in buyers}
    state = {}
    latest: dict = {}
    for v in load(folder, "review_votes"):
        if v["vote_type"] in (1, -1):
            k, t = (v["user_id"], v["review_id"]), v["voted_at"]
            rank = (t is not None, t if t is not None else 0, v["vote_type"])
            if k not in latest or rank > latest[k][0]:
                latest[k] = (rank, v["vote_type"])
    state = {k: x[1] for k, x in latest.items()}
    new_id = -1
    out = {}
    items = [dict(i) for i in load(folder, "order_items")]
    actions = ["add_review", "update_review", "delete_review", "vote"] + (["fulfill_item"] if with_fulfilment else [])
    for c in cmds(folder, *actions):
        a, u = c["action"], c["user_id"]
        if a == "fulfill_item":
            key = (c["order_id"], c["product_id"], c["seller_id"])
            rows_f = [i for i in items if (i["order_id"], i["product_id"], i["seller_id"]) == key]
            if rows_f and c["seller_id"] == u and any(i["status"] == "Unfulfilled" for i in rows_f):
                for i in rows_f:
                    if i["status"] == "Unfulfilled":
                        i["status"] = "Fulfilled"
                if c["order_id"] in buyers:
                    bought.add((buyers[c["order_id"]], c["seller_id"]))
            continue
        if a == "add_review":
            p, s = c["product_id"], c["seller_id"]
            kind, target = ("product", p) if p is not None else ("seller", s)
            col = "product_id" if kind == "product" else "seller_id"
            if (p is None) == (s is None):
                r = "bad_target"
            elif c["rating"] is None or not 1 <= c["rating"] <= 5:
                r = "bad_rating"
            elif c["text"] is None:
                r = "missing_comment"
            elif (kind == "product" and p not in products) or (kind == "seller" and s not in users):
                r = "no_target"
            elif any(x["user_id"] == u and x[col] == target for x in rows.values()):
                r = "already_reviewed"
            elif kind == "seller" and (u, s) not in bought:
                r = "not_purchased"
            else:
                r = None
                rows[new_id] = {"user_id": u, "product_id": p, "seller_id": s, "rating": c["rating"]}
                new_id -= 1
        elif a == "update_review":
            row = rows.get(c["review_id"])
            if row is None or row["user_id"] != u:
                r = "not_found"
            elif c["rating"] is not None and not 1 <= c["rating"] <= 5:
                r = "bad_rating"
            else:
                r = None
        elif a == "delete_review":
            row = rows.get(c["review_id"])
            if row is None or row["user_id"] != u:
                r = "not_found"
            else:
                r = None
                del rows[c["review_id"]]
        else:
            v, rid = c["vote_type"], c["review_id"]
            if v not in (1, -1):
                r = "bad_vote"
            elif rid not in rows:
                r = "no_review"
            elif rows[rid]["user_id"] == u:
                r = "own_review"
            else:
                r = None
                state[(u, rid)] = None if state.get((u, rid)) == v else v
        out[c["seq"]] = (r is None, r)
    return out
