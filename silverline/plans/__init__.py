"""Assembled plans and jobs: batch tables, named reports, the medallion runs."""
