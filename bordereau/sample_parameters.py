"""Sample product, dates and locators used by the `presets` modules."""

from bordereau.functions.dates import Months, to_epoch_millis

PRODUCT = "personal-auto"
POLICY_LOCATOR = "POL-007d24d1a9"
INVOICE_LOCATOR = "INV-ce3ae1f5ea"

# The reporting date and the end of the 30-day reporting period that starts on it.
AS_OF = to_epoch_millis("2022-11-22")
PERIOD_END = to_epoch_millis("2022-12-22")

# The full history, up to the extract cutoff at `HISTORY.end`.
HISTORY = Months.between("2021-01", "2023-06")
FIRST_DAY, LAST_DAY = "2021-01-01", "2023-06-30"

START_OF_2022 = to_epoch_millis("2022-01-01")
MIDDLE_OF_2022 = to_epoch_millis("2022-07-01")
START_OF_2023 = to_epoch_millis("2023-01-01")

# The CSV export period: 2022-08-01 04:00 to 2029-01-31 23:20 UTC.
EXPORT_START = 1659326400000
EXPORT_END = 1864596800000

# An excess-of-loss reinsurance layer: 40,000 in excess of 10,000 per claim.
RETENTION, LAYER_LIMIT = 10_000, 40_000

# This secret is public, so tokens generated with it do not protect sensitive data.
SAMPLE_SECRET = "example-secret"

FIELD_COLUMNS = (
    "policy_channel",
    "policy_discount",
    "policy_drivers_1_driver_lastname",
    "policy_drivers_2_driver_lastname",
    "exposure_make",
    "exposure_lienholders_1_lender",
    "peril_deductible",
    "peril_limit",
)
