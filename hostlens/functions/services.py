"""Weak-protocol predicates over the ``services`` array of a host.

Each predicate takes one service struct (after an explode, or as the element
of an array lambda); the host-level counters apply them to every element of
``services`` with array functions.  NULL fields, lists and elements never make
a flag true.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEAK_TLS_VERSIONS = ("TLSv1_0", "TLSv1_1")  # exact, case-sensitive selected versions counted as weak


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def weak_cipher(cipher: Column) -> Column:
    """A cipher is weak when, lower-cased, it contains ``cbc`` or contains neither ``aes`` nor ``chacha``."""
    low = F.lower(cipher)
    return low.contains("cbc") | (~low.contains("aes") & ~low.contains("chacha"))


def any_weak_cipher(ciphers: Column) -> Column:
    """True when some element of the cipher list is weak; NULL lists and elements count as not weak."""
    return _false_if_null(F.exists(ciphers, lambda c: _false_if_null(weak_cipher(c))))


# ---- one service struct -------------------------------------------------------------------

def weak_tls(service: Column) -> Column:
    return _false_if_null(service["tls"]["version_selected"].isin(*WEAK_TLS_VERSIONS))


def smbv1(service: Column) -> Column:
    smb = service["smb"]
    return _false_if_null(smb["smbv1_support"]) | _false_if_null(smb["smb_version"]["major"] == 1)


def weak_ssh(service: Column) -> Column:
    kex = service["ssh"]["kex_init_message"]
    return any_weak_cipher(kex["client_to_server_ciphers"]) | any_weak_cipher(kex["server_to_client_ciphers"])


def insecure(service: Column) -> Column:
    return weak_tls(service) | smbv1(service) | weak_ssh(service)


# ---- the whole services array ---------------------------------------------------------------

def service_count(services: str = "services") -> Column:
    """Number of non-NULL service elements; 0 for a NULL or empty list."""
    return F.coalesce(F.size(F.filter(F.col(services), lambda s: s.isNotNull())), F.lit(0))


def insecure_service_count(services: str = "services") -> Column:
    """Number of insecure service elements of a host; 0 for a NULL or empty list.

    Evaluated per host with one array filter, so counting needs no explode and no
    shuffle at the service grain.
    """
    return F.coalesce(F.size(F.filter(F.col(services), lambda s: s.isNotNull() & insecure(s))), F.lit(0))


def has_insecure_service(services: str = "services") -> Column:
    return F.coalesce(F.exists(F.col(services), lambda s: s.isNotNull() & insecure(s)), F.lit(False))
