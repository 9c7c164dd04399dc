"""The six business reports and the fact tables they are built on."""
