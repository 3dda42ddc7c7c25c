from tocsin.cli import main
from tocsin.llm import queries
from tocsin.plans.catalogue import discover_queries

main(queries=discover_queries(queries))
