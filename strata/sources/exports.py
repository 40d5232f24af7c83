"""Schemas of the marketplace's export files (one CSV table per file name
prefix), used to type the landed CSV when it is read back."""

from __future__ import annotations

TS = "TIMESTAMP_NTZ"

# Column names and types of each export table, in file column order.
EXPORT_SCHEMAS = {
    "purchases": f"order_id BIGINT, shopper_id BIGINT, status STRING, purchase_ts {TS}, approved_ts {TS}, "
                 f"carrier_ts {TS}, delivered_ts {TS}, estimated_ts {TS}, extracted_ts {TS}",
    "purchase_lines": f"order_id BIGINT, line_no INT, product_id BIGINT, merchant_id BIGINT, ship_limit_ts {TS}, "
                      "price DOUBLE, freight DOUBLE",
    "catalog": "product_id BIGINT, category STRING, name_length INT, description_length INT, photos_qty INT, "
               "weight_g INT, length_cm INT, height_cm INT, width_cm INT",
    "category_names": "category STRING, category_en STRING",
    "shoppers": f"shopper_id BIGINT, person_id BIGINT, zip_prefix STRING, city STRING, state STRING, created_ts {TS}",
    "merchants": f"merchant_id BIGINT, trade_name STRING, zip_prefix STRING, city STRING, state STRING, joined_ts {TS}",
    "payments": "order_id BIGINT, payment_seq INT, method STRING, installments INT, amount DOUBLE",
    "reviews": f"review_id BIGINT, order_id BIGINT, score INT, title STRING, message STRING, created_ts {TS}, "
               f"answered_ts {TS}",
}
