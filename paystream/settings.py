"""Names and codes shared by the jobs.

These are the values the upstream systems use on the wire; they are
parameters of the operators, collected here as defaults.
"""

# serviceName that marks a recharge order, and the success result code
RECHARGE_SERVICE = "reChargeNotifyReq"
SUCCESS_CODE = "0000"

# envelope columns and the key that identifies one record of a topic
ENVELOPE_COLUMNS = ("topic", "partition", "offset", "value", "timestamp")
RECORD_KEY = ("topic", "partition", "offset")

# consumer groups of the three jobs, as used in the saved-position store
RECHARGE_GROUP = "grp_recharge"
ORDER_GROUP = "grp_mall"
PAYMENT_GROUP = "grp_pay"
SAVED_POSITION_PREFIX = "offsets:"

# key-value store keys written by the jobs
FACTS_KEY = "bs:facts"
PER_MINUTE_KEY = "bs:countPerMin"
ORDER_FEE_KEY = "exam:fee"
ORDER_CATEGORY_KEY = "exam:kindFee"
ORDER_PROVINCE_KEY = "exam:prov"
DAY_PAYMENT_KEY = "work:DayPayment"
PHONE_MONTH_PREFIX = "work:"
DICTIONARY_KEY = "dict:city"

# per-partition intake caps of the jobs: records per partition per trigger
RECHARGE_RECORDS_PER_TRIGGER = 100
ORDER_RECORDS_PER_TRIGGER = 100
PAYMENT_RECORDS_PER_TRIGGER = 1200
# how often a capped job starts a batch, which makes its cap a rate
RECHARGE_INTERVAL = "1 second"
ORDER_INTERVAL = "1 second"
PAYMENT_INTERVAL = "2 seconds"

# records per partition per trigger of streams without an intake cap; a longer
# backlog is read in about so many batches, each of at most so many records per partition
RECORDS_PER_TRIGGER = 5_000
BACKLOG_BATCHES = 16
MOST_RECORDS_PER_TRIGGER = 1_000_000
# files that such a batch is landed in at most, which its tasks read side by side
FILES_PER_TRIGGER = 32
