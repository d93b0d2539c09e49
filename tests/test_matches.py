"""Record linkage on made-up people: second accounts are found, families and namesakes are not."""

from __future__ import annotations

import random

from brewlake.operators.matches import customer_matches
from tests.shop_rows import table


def test_finds_second_accounts_but_not_families(spark):
    r = random.Random(4)
    word = lambda n: "".join(r.choices("abcdefghijklmnoprstu", k=n))
    names = [f"{word(5)} {word(7)}" for _ in range(300)]
    people = []
    for i in range(800):
        home = people[-1] if people and r.random() < 0.2 else None  # lives with the one before
        phone, address = (home[1], home[2]) if home else (f"08{r.randint(10**8, 10**9)}", f"Jl. {word(8)} {r.randint(1, 99)}")
        people.append((r.choice(names), phone, address, f"{word(9)}@mail.example"))
    again = {}
    for i in r.sample(range(800), 80):
        name, phone, address, email = people[i]
        again[len(people) + 1] = i + 1
        people.append(r.choice([
            (name.upper(), phone, address.replace("Jl.", "jl"), word(9) + "@mail.example"),
            (name + "x", phone, None, email.replace("mail", "post")),
            (f" {name}", None, address, email.upper()),
        ]))
    users = table(spark, "users", [{"id": i, "email": p[3]} for i, p in enumerate(people, 1)] + [{"id": 9000, "email": "x"}, {"id": 9001, "email": "y"}])
    profile = table(spark, "profile", [{"id": i, "users_id": i, "username": p[0], "phone": p[1], "address": p[2]} for i, p in enumerate(people, 1)])
    found = {(x.user_a, x.user_b) for x in customer_matches(users, profile).collect()}
    true = {(a, b) for b, a in again.items()}
    assert len(found & true) >= 0.9 * len(true)
    assert len(found & true) >= 0.9 * len(found)


def test_no_accounts(spark):
    assert customer_matches(table(spark, "users", []), table(spark, "profile", [])).count() == 0
