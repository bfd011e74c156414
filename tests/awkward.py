"""Small random tables rich in ties, duplicates, nulls, invalid values and malformed files. All data is synthetic."""

import json
import math
from random import Random

from floorwright.schemas import DOCUMENT_COLUMNS, OPTIONAL_EXPERIMENT_FIELDS
from tests.tables import (
    make_ad_request,
    at,
    edit,
    entry,
    record,
    make_snapshot,
    tenant,
    unit,
)

REGIONS = {
    "de": "EUROPE",
    "fr": "EUROPE",
    "it": "EUROPE",
    "us": "AMERICAS",
    "jp": "ASIA",
}

_COUNTRIES = ["de"] * 6 + [
    "us",
    "us",
    "fr",
    "jp",
    "DE",
    "De",
    " de",
    "zz",
    "ß",
    "İ",
    "𝔞",
    "ｚ",
    "",
    " \x1f",
    None,
]
_PRICES = [
    None,
    math.nan,
    "NaN",
    "0.004",
    0,
    -0.002,
    0.000125,
    0.002675,
    0.001001,
    0.001004,
    0.45,
    0.5,
    0.6,
    7,
]
_CPMS = [
    "1.5",
    "1.50",
    "2",
    "3.25",
    "4",
    "0",
    "-1",
    "500",
    "500.01",
    "1e2",
    " 1",
    "1.",
    "",
    "free",
    None,
]
_SUFFIXES = [
    "_1",
    "_01",
    "_2",
    "_2",
    "_3",
    "_4",
    "_9",
    "_10",
    "_11",
    "",
    "_x",
    "_" + "9" * 40,
    "_1" + "0" * 40,
]
_UNIT_IDS = ["u0"] * 12 + [f"u{i}" for i in range(1, 25)]
_FEEDS = [(1, 2, "android", "reward")] * 3 + [
    (1, 2, "ios", "inter"),
    (1, 22, "android", "reward"),
    (2, 3, "ios", "x"),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RandomRowGenerator(seed)
    units = [generator.unit(position) for position in range(120)]
    objects = [generator.stored_object(units) for _ in range(150)]
    return {
        "tenants": [generator.tenant(tenant_id) for tenant_id in range(1, 31)],
        "store_objects": list({obj["obj_key"]: obj for obj in objects}.values()),
        "ad_units": units,
        "unit_experiments": [generator.experiment(f"u{i}") for i in range(0, 30, 2)],
        "unit_updates": generator.with_repeats(
            [generator.edit(update_id) for update_id in range(120)]
        ),
        "unit_lookups": [generator.lookup(lookup_id) for lookup_id in range(120)],
        "ad_requests": generator.with_repeats(
            [generator.request(request_id) for request_id in range(2500)]
        ),
        "country_codes": [
            {"country": code, "sales_region": region}
            for code, region in REGIONS.items()
        ],
    }


class _RandomRowGenerator(Random):
    def pick(self, *options):
        return self.choice(options)

    def some(self, factory, max_size: int) -> list | None:
        return (
            None
            if self.random() < 0.15
            else [factory() for _ in range(self.randint(0, max_size))]
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.sample(rows, len(rows) // 10) + rows[:1] * 30

    def unit_id(self) -> str:
        return self.pick(*_UNIT_IDS, "U0", "unknown")

    def feed(self) -> dict:
        return dict(
            zip(["customer_id", "app_id", "platform", "ad_type"], self.choice(_FEEDS))
        )

    def tenant(self, tenant_id: int) -> dict:
        overrides = self.pick(
            {},
            {},
            {},
            {"platform": None},
            {"ad_type": None},
            {"ad_type": "REWARD"},
            {"app_id": 9},
        )
        return tenant(
            tenant_id,
            package_name=self.pick("a", "a", "a", "b", "A ", "c"),
            **self.feed() | overrides,
        )

    def floor_entry(self) -> dict | None:
        kind = self.pick(*["INCLUDE"] * 6, "EXCLUDE", "include", None)
        base_entry = entry(
            self.choice(_CPMS),
            *self.choices(_COUNTRIES, k=self.randint(0, 3)),
            kind=kind,
            group="G",
        )
        return self.pick(
            *[base_entry] * 9,
            None,
            base_entry | {"countries": None},
            base_entry | {"country_group_name": None},
        )

    def settings(self) -> dict:
        def make_network_setting() -> dict:
            return {
                "ad_network": self.pick("n1", "n2", "N1", None),
                "disabled": self.pick(True, False, None),
            }

        def make_frequency_cap() -> dict:
            return {
                "cap_type": "time",
                "max_ads": self.pick(None, 0, 2, 5),
                "minute_gap": self.pick(None, 0, 600),
            }

        return {
            "name": self.pick(
                None,
                "",
                "other_2",
                *[self.pick("pilot", "my_PILOT") + self.choice(_SUFFIXES)] * 12,
            ),
            "disabled": self.pick(True, False, False, None),
            "bid_floors": self.some(self.floor_entry, 5),
            "ad_network_settings": self.some(make_network_setting, 3),
            "frequency_capping_settings": self.some(make_frequency_cap, 2),
        }

    def unit(self, position: int) -> dict:
        return unit(
            position,
            id=self.choice(_UNIT_IDS) if position % 2 else f"u{position}",
            customer_id=self.pick(1, 1, 1, 1, 2),
            package_name=self.pick("a", "a", "a", "a", "b", "A", " a", None),
            ad_format=self.pick(
                "reward", "REWARD", "REWARD", "INTER", "x", "reward ", None
            ),
            extra_json=self.pick(None, '{"note": "é\\n"}', "not json"),
            **self.settings(),
        )

    def experiment(self, unit_id: str) -> dict:
        return {
            "ad_unit_id": unit_id,
            "experiment_name": self.pick("trial", None),
            **self.settings(),
        }

    def percentiles(self) -> dict:
        base_price = self.lognormvariate(-5.5, 1.2)
        valid_prices = [round(base_price * (1 + step / 4), 6) for step in range(9)]
        return record(
            self.choice(_COUNTRIES),
            *self.pick(valid_prices, valid_prices, self.choices(_PRICES, k=9), []),
        )

    def stored_object(self, units: list[dict]) -> dict:
        feed = self.feed()
        hour = self.pick(*range(0, 120, 8), 168, 168, 217, 217, 217, 600)
        name = f"{feed['platform']}_{feed['ad_type']}.json"
        if self.random() < 0.15:
            unit_docs = [
                {key: row.get(key) for key in DOCUMENT_COLUMNS}
                for row in self.sample(units, 30)
            ]
            content = [
                doc | self.pick({}, {}, {"id": None}, self.settings())
                for doc in unit_docs
            ]
            folder = self.pick("uploads", "old/uploads")
            name = f"ad_unit_configurations_{name}"
        else:
            content = [self.percentiles() for _ in range(self.randint(1, 14))]
            folder = self.pick(
                *[at(self.uniform(0, 240)).date().isoformat()] * 8,
                "2025-02-30",
                "2025-5-1",
            )
            name = self.pick(
                *[name] * 9, f"rerun_{name}", f"{name}.tmp", name.upper(), "other.json"
            )
        body = json.dumps(content, indent=self.pick(None, 1), ensure_ascii=False)
        non_numeric_body = json.dumps([*content, record(None, "cheap")])
        invalid_bodies = [
            None,
            "",
            "[]",
            body[:-2],
            json.dumps(content[0]),
            body.replace("p30", "P30"),
            non_numeric_body,
        ]
        return make_snapshot(
            hour,
            self.choice(invalid_bodies) if self.random() < 0.2 else body,
            name,
            folder=folder,
            **feed,
        )

    def arrival(self, hour: float) -> dict:
        return {
            "received_at": at(
                hour + self.pick(*[0] * 8, 0.1, 5, 23, 24, 24.1, 70, -24, -25)
            )
        }

    def edit(self, update_id: int) -> dict:
        hour = self.randrange(0, 240, 12)
        changes = {
            name: value
            for name, value in self.settings().items()
            if self.random() < 0.5
        }
        supplied = self.pick(None, None, {}, {"disabled": False}, self.settings())
        return edit(
            update_id,
            hour,
            self.unit_id(),
            supplied=supplied,
            **changes,
            **self.arrival(hour),
        )

    def lookup(self, lookup_id: int) -> dict:
        fields = self.some(
            lambda: self.pick(
                *OPTIONAL_EXPERIMENT_FIELDS, "BID_FLOORS", " segments", "", None
            ),
            5,
        )
        kind = self.pick("ad_unit", "ad_unit", "experiment", "experiment", "AD_UNIT")
        return {
            "lookup_id": lookup_id,
            "doc_kind": kind,
            "ad_unit_id": self.unit_id(),
            "field_list": fields,
        }

    def request(self, request_id: int) -> dict:
        hour = self.randrange(0, 240, 4) + self.pick(0, 0, self.random())
        bid = round(self.lognormvariate(-5.5, 1), 5)
        return make_ad_request(
            request_id,
            hour,
            self.pick(
                *[bid] * 7,
                0.002,
                0.0015,
                bid * 1000,
                None,
                None,
                None,
                0.0,
                -1.0,
                math.nan,
                math.inf,
            ),
            ad_unit_id=self.pick(*[self.unit_id()] * 20, None),
            user_id=self.pick(None, 0, self.randrange(400), self.randrange(400)),
            country=self.choice(_COUNTRIES),
            test_group=self.pick(None, None, "control", "test", "TEST"),
            floor_cpm=self.pick(
                1.5,
                1.5,
                2.0,
                3.25,
                4.0,
                4.001,
                9.0,
                None,
                0.0,
                -1.0,
                math.nan,
                math.inf,
            ),
            ad_network=self.pick("n1", "n1", "n2", "n3", None),
            **self.feed(),
            **self.arrival(hour),
        )
