"""Default query parameters, based on the business day of 1 September 2017."""

from datetime import datetime
from decimal import Decimal

from fare_ledger.functions.times import business_cutoff_datetime

RUN_TIME = datetime(2017, 9, 1, 10)
CUTOFF = business_cutoff_datetime(RUN_TIME)
FARE = Decimal("19.00")
TARIFF = {datetime.min: Decimal("18.00"), datetime(2017, 6, 1): FARE}

# The journal ends four days before CUTOFF, so runs from FIRST_MISSED_RUN onward are still pending.
LAST_EXPORTED_CUTOFF = datetime(2017, 8, 27, 23, 59, 59)
FIRST_MISSED_RUN = datetime(2017, 8, 29, 10)

POOLED_CARD = "0550000017"
BUSIEST_CARRIER = "KT700101"
PERIOD_START = datetime(2017, 5, 1)
PERIOD_END = datetime(2017, 6, 1)

# Models are trained on data from before this timestamp.
TRAINING_END = datetime(2017, 8, 1)
