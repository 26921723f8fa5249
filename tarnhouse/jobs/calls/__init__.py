"""Jobs for call centre sessions, agents and queues."""
