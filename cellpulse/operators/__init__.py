"""DataFrame operators: rules, health windows, alerts, reports and registry checks."""
