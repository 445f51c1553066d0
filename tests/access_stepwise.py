"""A one-request-at-a-time model of the access sync, used to check the batch plan.

Each request is applied in ``seq`` order to in-memory users and grants, the
way a single-user stored procedure call would apply it.
"""

AGENT_RULES = (
    ("cafeteria manager", "Cafeteria Manager"),
    ("cafeteria assistant manager", "Cafeteria Manager"),
    ("regional manager", "Support Cafeteria Manager"),
    ("special diet manager", "Agent"),
)


def mapped(title, role_ids):
    t = (title or "").lower() if title is not None else None
    if t is not None:
        for phrase, role in AGENT_RULES:
            if phrase in t:
                return role_ids[role]
    return role_ids["No Access"]


def apply_stepwise(users, grants, requests, role_ids, stamp, exceptions=None):
    users = [dict(u) for u in users]
    grants = [dict(g) for g in grants]
    agent = role_ids["Agent"]
    next_user = max([u["user_id"] for u in users], default=0)
    next_grant = max([g["role_assignment_id"] for g in grants], default=0)
    for r in sorted(requests, key=lambda x: x["seq"]):
        role = mapped(r["job_title"], role_ids)
        addr = r["email"].lower() if r["email"] is not None else None
        base = None
        if addr is not None:
            hits = [u for u in users if u["email"] is not None and u["email"].lower() == addr]
            base = min(hits, key=lambda u: u["user_id"]) if hits else None
        if exceptions is None:
            if base is not None and any(g["user_id"] == base["user_id"] and g["role_id"] == agent for g in grants):
                role = agent
        elif addr is not None and addr in exceptions:
            role = exceptions[addr]
        if base is not None:
            for field in ("display_name", "job_title"):
                new, old = r[field], base[field]
                if new is not None and old is not None and new.lower() != old.lower():
                    base[field] = new
                    base["modified_on"] = stamp
            mine = sorted((g for g in grants if g["user_id"] == base["user_id"]),
                          key=lambda g: g["role_assignment_id"])
            # A null stored role compares as unknown, never as different.
            if mine and mine[0]["role_id"] is not None and mine[0]["role_id"] != role:
                for g in mine:
                    g["role_id"] = role
        else:
            next_user += 1
            users.append({"user_id": next_user, "display_name": r["display_name"], "email": r["email"],
                          "job_title": r["job_title"], "modified_on": stamp})
            next_grant += 1
            grants.append({"role_assignment_id": next_grant, "role_id": role, "user_id": next_user})
    return users, grants
