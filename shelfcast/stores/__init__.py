"""State persisted between job runs: orders, monthly demand, models, releases and the log."""
