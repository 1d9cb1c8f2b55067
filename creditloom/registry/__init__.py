"""Model registry: registered models, serving status and champion/challenger promotion."""
