"""Ready-to-run table-change jobs: each applies the logged requests of one kind.

Every job writes its changed tables (and its rejects) to a new folder under
the shared root and returns the rows its report describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.functions.storage import materialize, new_folder
from brewlake.operators import cart_changes, cart_replay, catalog_changes, snapshots, user_changes
from brewlake.sources import ingest
from brewlake.sources import requests as rq
from brewlake.sources.tables import Shop, read_table


def _feed(s: Shop, route: str, keep_malformed: bool = True) -> DataFrame:
    """One route's requests, parsed once: each job reads its feed in several branches."""
    return materialize(rq.feed(s.api_requests, route, keep_malformed=keep_malformed))


def cart_add_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    out = cart_changes.cart_add_apply(
        _feed(s, rq.CART_ADD), s.cart, s.cart_items, s.products, s.lookups, new_folder(spark, "cart-add")
    )
    return cart_changes.cart_lines_by_user(out["cart"], out["cart_items"])


def cart_remove_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    removals = _feed(s, rq.CART_REMOVE, keep_malformed=False)
    out = cart_changes.cart_remove_apply(removals, s.cart, s.cart_items, new_folder(spark, "cart-remove"))
    return out["cart_items"].select("id", "cart_id", "product_id", "variant_id", "size_id", "qty")


def checkout_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    outcome, _ = cart_changes.checkout_apply(
        _feed(s, rq.CHECKOUT), s.cart, s.cart_items, s.products, s.product_links, s.promotions, s.lookups,
        s.profile, s.shop_orders, s.order_items, new_folder(spark, "checkout"),
    )
    return outcome


def cart_log_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every logged checkout booked when cart adds, removals and checkouts take effect in one order."""
    s = Shop(spark, tables_dir)
    routes = [rq.CART_ADD, rq.CART_REMOVE, rq.CHECKOUT]
    log = materialize(rq.classify(s.api_requests).where(F.col("route").isin(routes)))
    outcome, _ = cart_replay.replay(
        *(rq.feed(log, route, keep_malformed=True) for route in routes), s.cart, s.cart_items, s.products,
        s.product_links, s.promotions, s.lookups, s.profile, s.shop_orders, s.order_items, new_folder(spark, "cart-replay"),
    )
    return outcome


def _uploads(s: Shop, routes: list[str]) -> DataFrame:
    return materialize(ingest.upload_manifest(s.api_requests).where(F.col("accepted") & F.col("route").isin(routes)))


def product_create_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return catalog_changes.product_create_apply(
        _feed(s, rq.PRODUCT_CREATE), s.products, s.product_img, s.product_links, s.lookups, new_folder(spark, "product-create")
    )


def product_update_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return catalog_changes.product_update_apply(
        _feed(s, rq.PRODUCT_UPDATE), s.products, s.product_img, s.product_links, s.lookups, new_folder(spark, "product-update")
    )


def product_delete_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return catalog_changes.product_delete_apply(
        _feed(s, rq.PRODUCT_DELETE, keep_malformed=False), s.products, s.product_img, s.product_links, s.cart_items,
        s.order_items, new_folder(spark, "product-delete"),
    )


def product_image_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return catalog_changes.product_image_append(
        _uploads(s, [rq.PRODUCT_PICTURE]), s.products, s.product_img, new_folder(spark, "product-images")
    )


def category_create_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return catalog_changes.category_create_apply(_feed(s, rq.CATEGORY_CREATE), s.lookups, new_folder(spark, "category-create"))


def category_rename_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return catalog_changes.category_rename_apply(_feed(s, rq.CATEGORY_RENAME), s.lookups, new_folder(spark, "category-rename"))


def category_delete_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return catalog_changes.category_delete_apply(
        _feed(s, rq.CATEGORY_DELETE, keep_malformed=False), s.lookups, s.products, s.product_img, s.product_links,
        s.cart_items, s.order_items, new_folder(spark, "category-delete"),
    )


def order_status_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return user_changes.order_status_apply(_feed(s, rq.ORDER_STATUS), s.shop_orders, s.lookups, new_folder(spark, "order-status"))


def user_register_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return user_changes.user_register_apply(_feed(s, rq.REGISTER), s.users, s.profile, new_folder(spark, "register"))


def user_update_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return user_changes.user_update_apply(
        _feed(s, rq.PROFILE_UPDATE), _feed(s, rq.ADMIN_USER_UPDATE), s.users, s.profile, new_folder(spark, "user-update")
    )


def profile_picture_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return user_changes.profile_picture_apply(
        _uploads(s, [rq.PROFILE_UPLOAD, rq.ADMIN_PROFILE_UPLOAD]), s.profile, new_folder(spark, "profile-picture")
    )


def credential_update_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Shop(spark, tables_dir)
    return user_changes.credential_update_apply(_feed(s, rq.RESET), s.users, new_folder(spark, "credentials"))


def product_row_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products whose rows the logged product updates altered, found by comparing snapshots."""
    s = Shop(spark, tables_dir)
    folder = new_folder(spark, "product-snapshots")
    before, after = f"{folder}/before", f"{folder}/after"
    snapshots.write_snapshot(s.products, "id", before)
    catalog_changes.product_update_apply(
        _feed(s, rq.PRODUCT_UPDATE), s.products, s.product_img, s.product_links, s.lookups, f"{folder}/updated"
    )
    snapshots.write_snapshot(read_table(spark, f"{folder}/updated", "products"), "id", after)
    return snapshots.changed_rows(spark, before, after, "id")
