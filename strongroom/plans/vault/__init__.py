"""Load Data Vault hubs, links and satellites from staging."""
