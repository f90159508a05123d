"""End-to-end jobs that read deliveries, plan the changes, and write the store and its reports."""
