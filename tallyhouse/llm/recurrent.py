"""A bidirectional GRU with attention pooling.

The gates follow Cho et al. (2014) and the pooling follows Yang et al. (2016).
Arrays have shape (step, feature, window). The two directions are stacked, so each time step takes
two matrix multiplications for both directions and all windows.
"""

import numpy as np

from tallyhouse.llm.logistic import sigmoid

Parameters = dict[str, np.ndarray]


def init_parameters(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Parameters:
    """Randomly initialize the gates of both directions and the per-step attention/output head."""
    parameters = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "state": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "head": rng.normal(0, 0.5 * hidden_size**-0.5, (2, 2, hidden_size)),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in parameters.items()}


def _stack_directions(values: np.ndarray) -> np.ndarray:
    return np.stack([values, values[::-1]], axis=1)


def _sum_directions(values: np.ndarray) -> np.ndarray:
    return values[:, 0] + values[::-1, 1]


class ForwardPass:
    """A forward pass over a batch of windows. ``training`` caches activations for ``gradients``."""

    def __init__(
        self, parameters: Parameters, inputs: np.ndarray, training: bool = False
    ) -> None:
        self.parameters = parameters
        self.inputs = _stack_directions(inputs)
        self.steps = []
        hidden_size = parameters["state"].shape[2]
        state = np.zeros((2, hidden_size, inputs.shape[2]), inputs.dtype)
        head_outputs = []
        for step_input in self.inputs:
            input_proj = parameters["input"] @ step_input
            state_proj = parameters["state"] @ state
            input_proj += parameters["gate_bias"]
            gates = sigmoid(input_proj[:, hidden_size:] + state_proj[:, hidden_size:])
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            state_proj = state_proj[:, :hidden_size]
            candidate = np.tanh(input_proj[:, :hidden_size] + reset * state_proj)
            prev_state = state
            state = candidate + update * (state - candidate)
            head_outputs.append(parameters["head"] @ state)
            if training:
                self.steps.append(
                    (prev_state, state_proj, reset, update, candidate, state)
                )

        attention_scores, self.outputs = _sum_directions(
            np.stack(head_outputs)
        ).swapaxes(0, 1)
        attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self.attention = attention / attention.sum(axis=0)
        self.pooled = (self.attention * self.outputs).sum(axis=0)
        self.logits = self.pooled + parameters["bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Parameters, np.ndarray]:
        """Backpropagate the loss gradient from the logits to the parameters and the inputs."""
        parameters = self.parameters
        grads = {name: np.zeros_like(values) for name, values in parameters.items()}
        grads["bias"] += d_logits.sum()
        d_outputs = self.attention * d_logits
        d_heads = _stack_directions(
            np.stack([d_outputs * (self.outputs - self.pooled), d_outputs], 1)
        )

        d_inputs, d_state = np.empty_like(self.inputs), 0
        for step in reversed(range(len(self.steps))):
            prev_state, state_proj, reset, update, candidate, state = self.steps[step]
            grads["head"] += d_heads[step] @ state.mT
            d_state = d_state + parameters["head"].mT @ d_heads[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * state_proj * reset * (1 - reset)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_input_proj = np.concatenate([d_candidate, d_reset, d_update], axis=1)
            d_state_proj = np.concatenate(
                [d_candidate * reset, d_reset, d_update], axis=1
            )
            grads["input"] += d_input_proj @ self.inputs[step].mT
            grads["state"] += d_state_proj @ prev_state.mT
            grads["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
            d_inputs[step] = parameters["input"].mT @ d_input_proj
            d_state = d_state * update + parameters["state"].mT @ d_state_proj
        return grads, _sum_directions(d_inputs)


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Parameters are updated in place."""

    def __init__(self, parameters: Parameters) -> None:
        self.parameters, self.count = parameters, 0
        self.means = dict.fromkeys(parameters, 0.0)
        self.squares = dict.fromkeys(parameters, 0.0)

    def step(self, gradients: Parameters, rate: float) -> None:
        """Apply one optimization step with learning rate ``rate``."""
        self.count += 1
        rate *= (1 - 0.999**self.count) ** 0.5 / (1 - 0.9**self.count)
        for name, gradient in gradients.items():
            self.means[name] = 0.9 * self.means[name] + 0.1 * gradient
            self.squares[name] = 0.999 * self.squares[name] + 0.001 * gradient**2
            self.parameters[name] -= (
                rate * self.means[name] / (np.sqrt(self.squares[name]) + 1e-8)
            )
