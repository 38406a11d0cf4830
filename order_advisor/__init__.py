"""Suggested orders for route sales, built on Spark.

For every shop that a sales rep visits tomorrow, the engine ranks the SKUs of the
shop's route (a per-route implicit-feedback model, or a popularity ranking), applies
the business rules (recent route sales, authorised assortment, stock cover, allow
list, no repeats of recent suggestions or purchases), keeps one SKU per category,
orders categories by tiered weights, caps the list by commercial segment and
publishes tomorrow's order file.

Layout:

* ``functions`` - column expressions (keys, labels, dates) shared by the operators.
* ``sources`` - typed readers and writers for the feeds, staged tables and outputs.
* ``operators`` - DataFrame-to-DataFrame steps: preparation, signals, rules,
  selection, the model and reports.
* ``plans`` - the daily job and its variants, composed from the operators.
* ``jobs`` - one function ``(spark, data_dir)`` per published result.
* ``streaming`` - the multi-day replay of the daily job.
"""

from order_advisor.config import RuleSet, RunConfig

__all__ = ["RunConfig", "RuleSet"]
