"""DataFrame operators: registry changes, subscriptions, routing, delivery queues, readings, traffic."""
