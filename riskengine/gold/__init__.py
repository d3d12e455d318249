"""Gold layer: analytical tables for detection, investigation and reporting."""
