"""Daily and weekly reports, their seven metrics, and the pipeline stages that produce them."""
