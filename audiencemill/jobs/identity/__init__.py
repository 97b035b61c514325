"""Identity resolution jobs that link related ids."""
