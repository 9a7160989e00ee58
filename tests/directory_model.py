"""A one-request-at-a-time model of the directory, for checking the Spark jobs.

It keeps the tables as Python dictionaries and applies each request exactly as
the directory rules say; it is slow and only meant for small test tables.
New ids follow the same rule as the Spark job so that tables compare exactly.
"""

from __future__ import annotations


def rlen(v):
    return len(v.rstrip(" "))


def supplied(v):
    return v is not None and v != ""


def simulate(contacts, phones, requests):
    """contacts: [(id, first, last, email)], phones: [(pid, cid, num)],
    requests: dicts in application order, one per seq."""
    clients = {c[0]: list(c[1:]) for c in contacts}
    ph = {p[0]: (p[1], p[2]) for p in phones}
    ids = [c[0] for c in contacts] + [r["client_id"] for r in requests if r["client_id"] is not None]
    client_base = min([0, *ids])
    phone_base = max([p[0] for p in phones], default=0) + 1
    width = max([len(r["phones"]) for r in requests if r["phones"] is not None], default=0) + 1
    out = {}
    for r in requests:
        op, cid, seq = r["op"], r["client_id"], r["seq"]
        status, rows, removed, out_cid = "not_found", 0, 0, cid
        if op == "add":
            out_cid = None
            plist = r["phones"] or []
            held = {v[2] for v in clients.values() if v[2] is not None}
            if r["first_name"] is None or r["last_name"] is None or any(p is None for p in plist):
                status = "not_null"
            elif (rlen(r["first_name"]) > 100 or rlen(r["last_name"]) > 100
                  or (r["email"] is not None and rlen(r["email"]) > 255) or any(rlen(p) > 20 for p in plist)):
                status = "too_long"
            elif r["email"] is not None and r["email"] in held:
                status = "unique"
            else:
                status = "ok"
                new = client_base - 1 - seq
                assert new not in clients
                clients[new] = [r["first_name"], r["last_name"], r["email"]]
                for i, p in enumerate(plist):
                    assert phone_base + seq * width + i not in ph
                    ph[phone_base + seq * width + i] = (new, p)
                rows, out_cid = 1 + len(plist), new
        elif op == "add_phone":
            if cid is None or r["phone_number"] is None:
                status = "not_null"
            elif rlen(r["phone_number"]) > 20:
                status = "too_long"
            elif cid not in clients:
                status = "foreign_key"
            else:
                status, rows = "ok", 1
                assert phone_base + seq * width not in ph
                ph[phone_base + seq * width] = (cid, r["phone_number"])
        elif op == "change":
            f = {k: r[k] for k in ("first_name", "last_name", "email") if supplied(r[k])}
            if not f:
                status = "noop"
            elif cid not in clients:
                status = "not_found"
            elif any(rlen(v) > (255 if k == "email" else 100) for k, v in f.items()):
                status = "too_long"
            elif "email" in f and any(v[2] == f["email"] for k, v in clients.items() if k != cid):
                status = "unique"
            else:
                status, rows = "ok", 1
                for k, v in f.items():
                    clients[cid][("first_name", "last_name", "email").index(k)] = v
        elif op == "delete_phone":
            hit = [k for k, v in ph.items()
                   if cid is not None and r["phone_number"] is not None and v == (cid, r["phone_number"])]
            for k in hit:
                del ph[k]
            rows = len(hit)
            status = "ok" if rows else "not_found"
        elif op == "delete":
            if cid in clients:
                del clients[cid]
                hit = [k for k, v in ph.items() if v[0] == cid]
                for k in hit:
                    del ph[k]
                status, rows, removed = "ok", 1, len(hit)
        out[seq] = (seq, op, status, out_cid, rows, removed)
    final_contacts = [(k, *v) for k, v in clients.items()]
    final_phones = [(k, *v) for k, v in ph.items()]
    return out, final_contacts, final_phones
