"""Run one report from the command line and save its result.

    spark-submit --py-files comptoir.zip -m comptoir.run REPORT FOLDER OUTPUT [--format parquet]
    python -m comptoir.run orders.city_sales_totals /lake/landed /lake/reports/city_sales

``REPORT`` is ``<module>.<report>`` of ``comptoir.plans`` (for example
``invoices.daily_invoice_revenue``); ``FOLDER`` holds the landed tables as
``<table>.parquet``.  The result is written to ``OUTPUT`` in parallel (an
existing OUTPUT is an error unless ``--replace`` is given); ``--show N``
prints N rows instead.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

from comptoir.config import RECOMMENDED_CONF

PLAN_MODULES = ("addresses", "invoices", "orders", "phones", "products", "storage", "text")


def available_reports() -> dict[str, object]:
    """Every ``name(spark, folder)`` function of the plan modules, as ``module.name``."""
    reports = {}
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"comptoir.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            params = list(signature.parameters)
            returns_table = signature.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            if (fn.__module__ == module.__name__ and params[:2] == ["spark", "folder"]
                    and returns_table and not name.startswith("_")):
                reports[f"{module_name}.{name}"] = fn
    return reports


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the report and write or show its result."""
    reports = available_reports()
    parser = argparse.ArgumentParser(description="Run one report over a folder of landed tables.")
    parser.add_argument("report", choices=sorted(reports), metavar="REPORT")
    parser.add_argument("folder")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "orc", "csv", "json"])
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    parser.add_argument("--replace", action="store_true", help="replace OUTPUT if it exists")
    args = parser.parse_args(argv)
    if not args.output and not args.show:
        parser.error("give an OUTPUT folder or --show N")

    builder = SparkSession.builder.appName(f"comptoir {args.report}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = reports[args.report](spark, args.folder)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        writer = result.write.mode("overwrite" if args.replace else "errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.output)


if __name__ == "__main__":
    main()
