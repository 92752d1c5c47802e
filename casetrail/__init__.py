"""casetrail: a Spark job library that turns mismatched case-register feeds into clean reports.

Subpackages: ``functions`` (column rules), ``operators`` (DataFrame steps), ``sources`` and
``sinks`` (readers and writers), ``plans`` (named jobs) and ``streaming`` (incremental jobs).
"""
