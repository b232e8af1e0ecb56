"""A small edge-case dataset with duplicate keys, boundary timestamps and many malformed values.

All data is synthetic, including the corrupted text.
"""

import json
import random

from tests.support.rows import (
    make_ad,
    at,
    make_hit,
    make_log_line,
    make_message,
    make_file_event,
    to_payload,
    make_post,
    reactions,
    make_request,
    make_transaction,
)

NUMBERS = [
    *(
        None,
        "",
        " 4 ",
        "\t7\n",
        "\x0b3\x0c",
        "+5",
        "007",
        "12.",
        "12.75",
        "1.005",
        "0",
        "0.5",
    ),
    *(
        "-3",
        "-.5",
        "1e3",
        "NaN",
        " nan ",
        "-nan",
        "-INF",
        "+Infinity",
        "1d",
        "0x10",
        "1_0",
        "٣",
    ),
    *(
        "2147483647.9",
        "2147483648",
        "-2147483648",
        "\xa04",
        "$1,200.50",
        "12,5 €",
        "1,2,3",
        "many",
    ),
]
PLAIN_TIMES = [
    *(None, "", "2025-02-30 10:00:00", "2024-02-29 23:59:59", "2025-03-30 24:00:00"),
    *(
        "2025-3-30 10:00:00",
        "2025-03-30 10:00:60",
        "1969-12-31 23:59:59",
        "1970-01-01 00:00:00",
    ),
    *(
        "2099-12-31 23:59:59",
        "2100-01-01 00:00:00",
        "2025-03-30 10:00:00\n",
        "2025-03-30",
    ),
]
ISO_TIMES = [
    text and f"{text.replace(' ', 'T')}Z" for text in PLAIN_TIMES
] + PLAIN_TIMES[3:4]
LOG_TIMES = [
    *(
        "30/Mar/2025:23:30:00 -0130",
        "30/Mar/2025:12:00:00 +1800",
        "30/Mar/2025:12:00:00 +1801",
    ),
    *(
        "30/mar/2025:12:00:00 +0000",
        "31/Apr/2025:12:00:00 +0000",
        "30/Mar/2025:12:00:00 -0000",
    ),
    *(
        "01/Jan/1970:00:10:00 +0100",
        "30/Mar/2025:12:00:00 +0060",
        'some "day" [soon',
        " ",
    ),
]
SEARCH_QUERY_STRINGS = [
    *(
        "q=Tea",
        "q=+tea%20",
        "page=2&q=TEA&q=x",
        "faq=1&q=%C3%89T%C3%89",
        "q=",
        "q=+",
        "q=a%",
        "q",
    ),
    *(
        "q=%+1",
        "q=%FF",
        "q=%EF%BF%BD",
        "q=%C3",
        "q=a%2Bb",
        "q=a?q=b",
        "x=?q=no",
        "q=%09tab",
        "q=é",
    ),
]
MALFORMED_MESSAGES = [
    *(
        None,
        b"\xff{}",
        b'{"log": "\xc3"}',
        "",
        "  ",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"log": 1}]',
    ),
    *(
        "{}",
        " { \n} ",
        "{'log': 'x'}",
        '{"log": "x"} junk',
        '{"log": "x"}]',
        '{"log": 01}',
    ),
    *(
        '{"log": "x"},{"log": "y"}',
        '{"log": "x",}',
        '{"log": "a\tb"}',
        "{1: 2}",
        '{"log": ',
    ),
    *(
        '{"price$": 1}',
        '{"\\u0024set": 1}',
        '{"x": {"$in": 1}, "y": "$"}',
        '{"LOG": "x"}',
    ),
    *(
        '{"ad_id": 1}',
        '{"ad_id": null, "campaign_id": null, "log": "x"}',
        '{"post_id": null}',
    ),
    *(
        '{"a.b": 1, "a": {"b": 2, "c": [1]}}',
        '{"é": 1.5, "Z": true, "": null, "😀": 1, "ａ": 1}',
    ),
]
IDS = [
    *(
        {"$oid": "ab" * 12},
        {"$oid": "AB" * 12},
        {"$oid": "zz"},
        {"$oid": None},
        {"$oid": 12},
    ),
    *(
        {"$oid": "ab" * 12 + "\n"},
        {"other": 1},
        "ab" * 12,
        "import-1",
        "",
        None,
        7,
        [1],
    ),
]
HEADER = (
    "transaction_id,customer_id,transaction_date,product_id,quantity,total_amount,"
    "payment_method,transaction_status"
)
CSV_FILES = [
    HEADER,
    f"{HEADER}\r\n1,c,2025-03-30 10:00:00,P1,1,5,Cash,Completed\r\n\r\n   \r\n2,,,,,,,\r3,c",
    f'{HEADER}\n4,c,d,P1,1,"1,5","say ""hi""","two\r\nlines",surplus\n5,"",é😀\n\n',
    '"quantity",note,customer_id,transaction_id\n3,back\\slash,c,6\n3,back\\slash,c,6\n,',
    "log,price$\nx,1\n",
    "post_id\n9\n",
    "\n\n",
]
MALFORMED_JSON_FILES = [
    *(
        "[]",
        " [ ] \n",
        "{}",
        '{"a": 1}\n{"a": 2}',
        '[{"a": 1}',
        '[{"a": 1}] x',
        '[{"a": 1},]',
    ),
    *(
        "[1],[2]",
        "[1]]",
        "['a']",
        " ",
        "null",
        '[1, "two", null, [3], {}, "{\\"log\\": 1}", true]',
    ),
]

# Values around the session (1800), match (600), lateness (3600) and attribution (604800) thresholds.
OFFSET_SECONDS = [
    0,
    1,
    599,
    600,
    601,
    1800,
    3600,
    3601,
    5402,
    43199,
    43200,
    45000,
    604800,
    604801,
]
OFFSET_SECONDS += [day * 86400 for day in (2, 6, 8, 15, 16, 30)]


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows for every table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def perturb_row(row: dict, **edge_case_values: list) -> dict:
        """Return the row with a random arrival delay and, occasionally, one edge-case field value."""
        field = pick(list(to_payload(row)))
        override = {field: pick(edge_case_values.get(field, [None, "", " "]))}
        delay = at(pick([0, -5, 3600, 3600.000001, 86400 * 3])) - at(0)
        return (
            row | {"received_at": row["received_at"] + delay} | pick([{}, {}, override])
        )

    def generate_ids(count: int) -> list[str]:
        formats = ["{:024x}", "{:024x}", "{:024X}", "{}", "é{}", "😀{}", "ａ{}"]
        return [
            pick(formats).format(number) for number in rng.sample(range(10**6), count)
        ]

    def pick_skewed_key(prefix: str, count: int) -> str:
        """Pick one of ``count`` keys, skewed so the first accounts for over a third of the rows."""
        return f"{prefix}{pick([0, rng.randrange(count), rng.randrange(count)])}"

    def generate_transaction(_id: str) -> dict:
        row = make_transaction(
            _id,
            pick(OFFSET_SECONDS),
            transaction_id=pick_skewed_key("t", 150),
            customer_id=pick_skewed_key("c", 25),
            product_id=pick_skewed_key("P", 14),
            total_amount=pick(["10.50", "10.50", "3", "99.995"]),
            payment_method=pick(["Credit Card", "Credit Card", "credit card", "Cash"]),
            transaction_status=pick(["Completed"] * 4 + ["Pending", "Failed"]),
        )
        return perturb_row(
            row, quantity=NUMBERS, total_amount=NUMBERS, transaction_date=PLAIN_TIMES
        )

    def generate_ad(_id: str) -> dict:
        row = make_ad(
            _id,
            pick(OFFSET_SECONDS),
            ad_id=pick_skewed_key("a", 200),
            campaign_id=pick_skewed_key("m", 5),
            clicks=pick(
                ["0", "50", "51", "900", "1000", "1001", str(rng.randrange(999))]
            ),
            conversions=pick("0123"),
            currency=pick(["EUR", "unknown", None]),
        )
        numeric_edge_cases = dict.fromkeys(
            ["impressions", "clicks", "conversions", "spend"], NUMBERS
        )
        return perturb_row(row, timestamp=ISO_TIMES, **numeric_edge_cases)

    def generate_post(_id: str) -> dict:
        tags = [
            pick([pick_skewed_key("tag", 20), "ÉTÉ", "été", "", None])
            for _ in range(rng.randrange(6))
        ]
        row = make_post(
            _id,
            pick(OFFSET_SECONDS),
            post_id=pick_skewed_key("p", 300),
            user_id=pick(["user_500000", pick_skewed_key("u", 6)]),
            text=pick(
                ["hello world", 'a "quote"\nand 😀 #tag', "back\\slash 12, 1e3]"]
            ),
            hashtags=tags,
        )
        reaction_edge_cases = [
            None,
            reactions(None, None, None),
            *map(reactions, NUMBERS),
        ]
        return perturb_row(
            row,
            timestamp=ISO_TIMES,
            hashtags=[None, [None]],
            reactions=reaction_edge_cases,
        )

    def generate_path() -> str:
        static_paths = [
            "/home",
            "/cart/add",
            "/checkout",
            "/checkout",
            "/product/",
            "/Checkout",
            "*",
            "a/b/c",
        ]
        return pick([*static_paths, *[f"/product/{pick_skewed_key('P', 30)}"] * 4])

    def generate_hit(_id: str) -> dict:
        customer = rng.randrange(25)
        campaign = pick(
            [pick_skewed_key("m", 7), pick_skewed_key("m", 7), "", "m0&utm_campaign=m1"]
        )
        urls = [
            generate_path(),
            f"{generate_path()}?utm_campaign={campaign}",
            f"/search?{pick(SEARCH_QUERY_STRINGS)}",
        ]
        log_fields = {
            "ip": pick([f"c{customer}", f"192.0.2.{customer // 3}"]),
            "user": pick(["-", f"c{customer}", f"c{customer}"]),
            "method": pick(["GET", "POST"]),
            "url": pick(urls),
            "status": pick(
                [200, 200, 200, 299, 302, 399, 400, 499, 500, 599, 600, "200.7", "-"]
            ),
            "size": pick([10, "-", "3000000000", "7.9", '"']),
            "referrer": pick(
                [
                    "-",
                    "",
                    "https://shop.example",
                    f"https://shop.example{generate_path()}?a",
                ]
            ),
        }
        log_fields |= pick([{}, {}, {"ip": "192.0.2.0", "user": "c0"}])
        log_fields |= pick(
            [{}] * 8 + [{"time": pick(LOG_TIMES)}, {"agent": pick(["", "a] [b"])}]
        )
        line = make_log_line()
        return perturb_row(
            make_hit(_id, pick(OFFSET_SECONDS), **log_fields),
            log=[None, "", line[:60], f"{line}\n"],
        )

    def generate_record() -> dict:
        record = to_payload(
            pick([generate_transaction, generate_ad, generate_post, generate_hit])("0")
        )
        type_override = {
            pick(list(record)): pick(
                [12, 2.5, True, [1, "a", None], {"likes": 4}, "text"]
            )
        }
        return record | pick([{}, {}, {}, type_override, {"_id": pick(IDS)}])

    def generate_file_event(event_id: int) -> dict:
        records = json.dumps(
            [generate_record() for _ in range(6)], indent=pick([None, 2])
        )
        lines = [
            pick(["a", "a", " a\t", "\xa0b\u2003", "", " \x85", "c\u2028d"])
            for _ in range(7)
        ]
        name, content = pick(
            [
                ("transactions.csv", pick(CSV_FILES)),
                ("ad_campaign_data.json", pick([records, pick(MALFORMED_JSON_FILES)])),
                ("social_data.json", pick([records, pick(MALFORMED_JSON_FILES)])),
                (
                    "server_logs.txt",
                    pick(["", "\ufeff"]) + pick(["\n", "\r\n", "\r"]).join(lines),
                ),
                (
                    pick(["SERVER_LOGS.TXT", "old_transactions.csv", "notes.txt"]),
                    "x\ny",
                ),
            ]
        )
        return make_file_event(
            event_id,
            pick(["/in/a b/", "/in/a b/", "/in/*/", ""]) + name,
            pick([content] * 8 + [None, ""]),
            pick(["created", "created", "modified", "modified", "modified", "deleted"]),
            pick([0, 0.001, 43200, rng.randrange(86400)]),
        )

    def generate_request(request_id: int) -> dict:
        return make_request(
            request_id,
            pick(["transactions", "social", "adcampaign"] * 3 + ["Social", None]),
            pick(
                [
                    "Credit Card",
                    "Credit Card",
                    "Cash",
                    "u0",
                    "user_500000",
                    "",
                    "50",
                    None,
                ]
            ),
            pick([None, -1, 0, 1, 2, 7, 64, 2**31 - 1]),
            pick([None, -(2**31), -4, 0, 50, 899, 900, 1000, 2**31 - 1]),
        )

    values = [
        *MALFORMED_MESSAGES,
        *MALFORMED_MESSAGES,
        *(generate_record() for _ in range(500)),
    ]
    partition_offsets = rng.sample(
        [(p, o) for p in (0, 1, 2**40) for o in range(220)], len(values)
    )
    requests = [generate_request(number) for number in range(120)] + [
        make_request(120, "social", "unlucky")
    ]
    return {
        "transactions_raw": [generate_transaction(_id) for _id in generate_ids(1500)],
        "ad_campaign_raw": [generate_ad(_id) for _id in generate_ids(900)],
        "social_data_raw": [
            *map(generate_post, generate_ids(900)),
            make_post("z", user_id="unlucky", text=None),
        ],
        "logs_raw": [generate_hit(_id) for _id in generate_ids(1500)],
        "topic_messages": [
            make_message(offset, value, pick(OFFSET_SECONDS), partition)
            for (partition, offset), value in zip(partition_offsets, values)
        ],
        "landing_files": [
            generate_file_event(number) for number in rng.sample(range(-20, 900), 200)
        ],
        "search_requests": requests + requests[:20],
    }
