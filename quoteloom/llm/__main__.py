"""Run one corpus query on a data directory."""

from quoteloom.run_query import main

if __name__ == "__main__":
    main(packages=["llm"], module="quoteloom.llm")
