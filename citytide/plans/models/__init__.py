"""Pattern analysis and predictive models built on the fact table and feeds."""
