"""Synthetic rows for a minimal book of business with one of each entity, used in hand-computed test cases."""

from decimal import Decimal

POLICY = {
    "locator": "P",
    "product_name": "auto",
    "currency": "USD",
    "issued_timestamp": 0,
}
INSURED_ENTITIES = [
    {"locator": "E", "entity": "exposure", "owner_locator": "P", "name": "car"},
    {"locator": "R", "entity": "peril", "owner_locator": "E", "name": "fire"},
]
INVOICE = {
    "locator": "I",
    "id": 1,
    "policy_locator": "P",
    "status": "paid",
    "created_timestamp": 0,
    "updated_timestamp": 15,
}
SUB_CLAIM = {
    "locator": "S",
    "policy_locator": "P",
    "peril_locator": "R",
    "created_timestamp": 0,
}
CLAIM = {
    "locator": "C",
    "policy_locator": "P",
    "created_timestamp": 0,
    "discarded": False,
    "sub_claims": [SUB_CLAIM],
}


def timestamp_fields(**timestamps):
    return {f"{name}_timestamp": timestamp for name, timestamp in timestamps.items()}


def money(*amounts):
    return tuple(Decimal(str(amount)) for amount in amounts)


def make_segment(locator, premium, start, end, issued=-1, replaced=None, **overrides):
    return {
        "locator": locator,
        "peril_locator": "R",
        "policy_locator": "P",
        "policy_characteristics_locator": "PS",
        "exposure_characteristics_locator": "ES",
        "policy_modification_locator": "M",
        "premium": Decimal(premium),
        **timestamp_fields(
            start=start, end=end, created=0, issued=issued, replaced=replaced
        ),
        **overrides,
    }


def upper_segments(replaced_level=None):
    return [
        {"locator": locator, "entity": level, "owner_locator": locator[0]}
        | timestamp_fields(
            start=0, end=10, replaced=1 if level == replaced_level else None
        )
        for locator, level in (("PS", "policy"), ("ES", "exposure"))
    ]


def make_transaction(number, amount, kind="premium", **overrides):
    foreign_keys = {
        "policy_locator": "P",
        "invoice_locator": "I",
        "peril_characteristics_locator": "A",
    }
    return (
        {
            "id": number,
            "type": kind,
            "amount": Decimal(amount),
            "policy_modification_locator": "M",
        }
        | foreign_keys
        | overrides
    )


def version(number, status, created, incident=None):
    return {
        "id": number,
        "claim_locator": "C",
        "claim_status": status,
    } | timestamp_fields(created=created, incident=incident)


def payable(locator, amount, created, **overrides):
    base_row = {
        "locator": locator,
        "sub_claim_locator": "S",
        "amount": Decimal(amount),
        "reserve_type": "loss",
    }
    return base_row | timestamp_fields(created=created) | overrides


def field(number, segment_locator, name, value, **overrides):
    entity = {"P": "policy", "E": "exposure"}.get(segment_locator[0], "peril")
    base_row = {
        "id": number,
        "entity": entity,
        "characteristics_locator": segment_locator,
        "is_group": False,
    }
    return base_row | {"field_name": name, "field_value": value} | overrides


def make_reserve(number, reserve_id, amount, created):
    return {
        "id": number,
        "reserve_id": reserve_id,
        "amount": amount and Decimal(amount),
    } | timestamp_fields(created=created)
