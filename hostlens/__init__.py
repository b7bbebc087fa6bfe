"""hostlens: security-posture analytics over Internet scan snapshots, on Spark.

The library reads nested host scan records and vulnerability advisories, and
answers, for any cohort of hosts against a baseline:

* which operating systems are exposed, by region;
* which hosts run an OS that matches a published vulnerability (CPE wildcard match);
* how many services use weak TLS, SMB or SSH settings;
* how many ports are open and which services sit on non-standard ports;
* whether the cohort differs significantly from the baseline, and whether
  wealth or rurality explain the gap.

Every step is a DataFrame -> DataFrame function; nothing is collected to the
Spark driver except bounded constants (such as the set of distinct CPE
wildcard masks, at most 1,024 values).
"""

DEFAULT_COHORT_ASN = 64777

__all__ = ["DEFAULT_COHORT_ASN"]
