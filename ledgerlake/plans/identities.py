"""People registered under several client ids become one customer with all their accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import rkey
from ledgerlake.plans.profiling import identity_digits
from ledgerlake.sources.store import Store

CONTACT = ("email", "address1", "city", "state", "zipcode", "marital_status")


def merge_identities(store: Store, customers: DataFrame, bridge: DataFrame) -> DataFrame:
    """One row for each person: the surviving client id, all ids, the newest contact details and the number of accounts.

    Client ids with the same nine social security digits and birth date are one person; the one delivered
    first survives. Writes ``customer/replaced_ids`` (each replaced id and its survivor) and
    ``customer/account_links`` (each person and account once)."""
    digits = identity_digits("social")
    known = (F.length(digits) == 9) & F.col("birth_date").isNotNull()
    person = F.struct(F.when(known, digits), F.when(known, F.col("birth_date")), F.when(~F.coalesce(known, F.lit(False)), F.col("client_id")))
    people = customers.groupBy(person.alias("person")).agg(
        F.min_by("client_id", F.struct("first_file", "client_id")).alias("customer_id"),
        F.sort_array(F.collect_list("client_id")).alias("client_ids"),
        F.max_by(F.struct(*CONTACT), F.struct("last_file", "client_id")).alias("contact"),
    )
    store.replace(people.select("customer_id", "client_ids", "contact.*"), "customer/people")
    people = store.read("customer/people")
    ids = people.select("customer_id", F.explode("client_ids").alias("client_id"))
    store.replace(ids.where("client_id <> customer_id"), "customer/replaced_ids")
    links = bridge.where(F.col("account_id").isNotNull()).select(rkey("customer_id").alias("client_id"), rkey("account_id").alias("account_id"))
    store.replace(links.join(ids, "client_id").select("customer_id", "account_id").distinct(), "customer/account_links")
    accounts = store.read("customer/account_links").groupBy("customer_id").agg(F.count(F.lit(1)).alias("accounts"))
    return people.join(accounts, "customer_id", "left").select("customer_id", "client_ids", *CONTACT, F.coalesce("accounts", F.lit(0)).alias("accounts"))
