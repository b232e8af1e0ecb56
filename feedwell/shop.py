"""The shop's URL structure and default parameters for named queries."""

from datetime import date

SITE = "https://shop.example"
HOME_PATH = "/home"
SEARCH_PATH = "/search"
PRODUCT_PREFIX = "/product/"
CART_PATH = "/cart/add"
CHECKOUT_PATH = "/checkout"

SEARCH_PARAMETER = "q"
CAMPAIGN_PARAMETER = "utm_campaign"

# Fixed values keep named queries reproducible. The underlying jobs accept them as arguments.
RUN_DATE = date(2025, 5, 4)
PREVIOUS_RUN_DATE = date(2025, 3, 31)
TRAINING_END = date(2025, 4, 14)
PAYMENT_METHOD = "Credit Card"
USER_ID = "user_500000"

# Default customer and user IDs whose records the erasure query deletes.
ERASED_CUSTOMERS = ("500000", "1000000", "1000001")
ERASED_USERS = ("user_500000", "user_1000000")
