"""billwise: clean, merge and analyse messy client and invoice exports on Spark."""
